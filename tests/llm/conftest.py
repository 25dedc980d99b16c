import pytest
from pyspark.sql import functions as F

from hopline.llm import frames

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "id key row size count digest spans score label_ slice draw position epoch taken entry blocked host path origin "
    "order component kept turn document node parent group vector _hot _salt"
).split()


@pytest.fixture
def cluttered():
    """Return a function that adds columns with conflicting or dotted names to a DataFrame."""
    return lambda df: df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ]
    )


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-scale code paths on small inputs: no broadcast joins, salted keys and many small Arrow batches."""
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)

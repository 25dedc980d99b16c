import os

import pytest
from hopline.operators.graph.model import Graph
from hopline.runtime.loops import IterationContext
from hopline.runtime.storage import create_small_dataframe
from hopline.session import build_session
from tests import brute_force


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("hopline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the test tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def frame(spark):
    return lambda rows, schema: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def graph_of(frame):
    return lambda edges: Graph.from_pairs(frame(edges, "src bigint, dst bigint"))


@pytest.fixture(scope="session")
def village(graph_of) -> Graph:
    return graph_of(brute_force.SAMPLE_EDGES)


@pytest.fixture
def saved_rows(monkeypatch) -> list[int]:
    """Record the row count of each checkpoint written by ``IterationContext.save``."""
    row_counts = []
    original_save = IterationContext.save

    def save_and_count(context: IterationContext, df):
        checkpoint_df = original_save(context, df)
        row_counts.append(checkpoint_df.count())
        return checkpoint_df

    monkeypatch.setattr(IterationContext, "save", save_and_count)
    return row_counts

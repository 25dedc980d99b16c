"""Settings and helpers shared by the predefined queries and the corpus pipeline."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.token_store import TokenStore, write_token_store
from hopline.llm.toxicity import ToxicityModel, train_toxicity
from hopline.operators.ordering import with_row_number
from hopline.runtime.storage import new_output_dir

TOXICITY_THRESHOLD = 0.7
# Weights at the start and end of training, with means of 5, 2 and 1. Low-weight sources ramp up late in training.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.0, 2.0))
# Relative to the directory set by the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "byte_bpe_50k.json"


def train_toxicity_from_labels(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train with the documents labelled ``toxic`` as positives. Other labels only serve to estimate the class prior."""
    prior = labels.agg(F.avg(F.expr("int(toxic = 1)"))).first()[0] or 0.0
    return train_toxicity(documents, labels.filter("toxic = 1"), prior)


def assign_source_schedules(documents: DataFrame) -> DataFrame:
    """Assign schedules round-robin to the sources, ordered by code point with nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "turn",
        start=0,
    )
    schedules = F.array(*[F.lit(list(weights)) for weights in SCHEDULES])
    return sources.select(
        "source", schedules[F.col("turn") % len(SCHEDULES)].alias("weights")
    )


def write_tokens(documents: DataFrame, order: Sequence[Column | str]) -> TokenStore:
    """Write a token store to a fresh folder under ``spark.checkpoint.dir``, which is logged."""
    output_dir = new_output_dir(documents.sparkSession, "tokens")
    return write_token_store(
        documents,
        output_dir,
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
        order=order,
    )


def with_token_checksum(token_rows: DataFrame) -> DataFrame:
    """Replace the token ids in rows read from a token store with their CRC32 checksum."""
    return token_rows.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

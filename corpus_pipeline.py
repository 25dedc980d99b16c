"""Five-stage pipeline that turns raw documents into a training stream of token ids.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Its output is written to Parquet and read back as the next stage's ``docs``. Every
stage but the last preserves the input schema, including extra columns. Empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.llm import recipe
from hopline.llm.decontamination import detect_contamination
from hopline.llm.frames import stage
from hopline.llm.minhash import near_duplicates
from hopline.llm.mixing import build_curriculum, plan_sources, word_count
from hopline.runtime.storage import drop_materialized, keep, temporary_tables
from hopline.session import build_session
from hopline.sources.tables import repartition_if_needed, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by a classifier trained on the confirmed toxic documents.

    Rows are scored independently by text, so ids may be null or duplicated. Null and empty texts are kept.
    """
    model = recipe.train_toxicity_from_labels(docs, table(spark, sf_dir, "labels"))
    return repartition_if_needed(docs).filter(
        model.score("text") < recipe.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents connected by 80% overlap of five-word shingles.

    Null and empty texts are kept. Null ids are dropped, and duplicate ids keep the row with the lowest text hash.
    """
    duplicate_ids = stage(near_duplicates(docs).filter("NOT kept").select("doc_id"))
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("turn", row_num)
        .filter("turn = 1")
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names and units.

    Null and empty texts are kept. Rows sharing an id, including a null id, are kept or dropped together.
    """
    leaks = stage(
        detect_contamination(docs, table(spark, sf_dir, "benchmark"))
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document 0 to 3 times according to its source's weight, and sort into training order.

    A null source is treated as its own source. Texts with no words are excluded. Each row is a separate document.
    """
    sized_df = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        F.struct("*").alias("document"),
    )
    return build_curriculum(
        sized_df, plan_sources(sized_df, recipe.assign_source_schedules(docs))
    ).select("document.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the rows to a token store, preserving their on-disk order, and read the store back.

    Returns ``(doc_id, start, n_tokens, ids_crc32)`` per row. A null or empty text is encoded as just the end token.
    """
    part_file = F.input_file_name()
    sort_keys = [
        F.length(part_file),
        part_file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return recipe.with_token_checksum(recipe.write_tokens(docs, sort_keys).scan(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_func in STAGES:
        with temporary_tables():
            result = keep(stage(stage_func(spark, docs, sf_dir)))
        drop_materialized(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to a training stream of token ids."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    sf_dir = parser.parse_args().tables
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hopline").setLevel(logging.INFO)
    run(build_session("corpus-pipeline"), sf_dir).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()

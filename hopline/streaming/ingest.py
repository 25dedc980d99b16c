"""Exactly-once ingestion of a live feed topic into its store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hopline.runtime.parallel import run_concurrently
from hopline.runtime.storage import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
    temporary_tables,
)
from hopline.sources import feed
from hopline.sources.tables import SCHEMAS
from hopline.streaming.stores import ChangeLog, append_batch, read_table_or_empty

_TABLES = {"accepted": feed.accepted, "rejected": feed.rejected}


def ingest(messages: DataFrame, topic: feed.Topic, store: str) -> DataStreamWriter:
    """Append the topic's messages to ``<store>/accepted`` or, with a reason, to ``<store>/rejected``.

    Messages can be redelivered at any time, so no watermark could bound Spark's built-in deduplication state.
    Instead, each batch is deduplicated against a stored index of ingested IDs. The index consists of a few sorted
    runs, and each batch reads only its own ID range.
    """
    id_index = ChangeLog(f"{store}/index", "message_id bigint", ["message_id"])

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_messages, id_range = materialize_with_metrics(
            feed.decode(batch_df, topic),
            low=F.min("message_id"),
            high=F.max("message_id"),
        )
        if batch_id > 0:
            seen_ids = id_index.versions(spark, batch_id).filter(
                F.col("message_id").between(id_range["low"], id_range["high"])
            )
            new_messages = materialize(
                new_messages.join(seen_ids, "message_id", "left_anti")
            )
        run_concurrently(
            spark,
            partial(id_index.upsert, new_messages, batch_id),
            *[
                partial(
                    append_batch, filter_fn(new_messages), f"{store}/{name}", batch_id
                )
                for name, filter_fn in _TABLES.items()
            ],
        )

    topic_messages = messages.filter(F.col("topic") == topic.name)
    return topic_messages.writeStream.option(
        "checkpointLocation", f"{store}/checkpoint"
    ).foreachBatch(process_batch)


def read_stored_messages(
    spark: SparkSession, topic: feed.Topic, store: str, table: str = "accepted"
) -> DataFrame:
    """Read the store's ``accepted`` or ``rejected`` table."""
    empty_df = _TABLES[table](
        feed.decode(create_small_dataframe(spark, [], SCHEMAS["feed_messages"]), topic)
    )
    return read_table_or_empty(spark, f"{store}/{table}", empty_df.schema).select(
        *empty_df.columns
    )

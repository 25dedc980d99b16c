"""Predefined corpus queries, each a function of ``(spark, data_dir)`` over a directory of Parquet tables.

They read ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``, ``benchmark (item_id, text)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding, label)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm import recipe
from hopline.llm.decontamination import detect_contamination
from hopline.llm.frames import skew_safe_join, stage
from hopline.llm.language import identify_languages, train_text_model
from hopline.llm.minhash import MinHash, near_duplicates
from hopline.llm.mixing import build_curriculum, plan_sources, source_key, word_count
from hopline.llm.neighbour_descent import near_duplicate_vectors
from hopline.llm.repeats import remove_repeats
from hopline.sources.tables import repartition_if_needed, table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with a four-word shingle Jaccard similarity of at least 0.8."""
    return near_duplicates(
        table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    documents = table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    model = recipe.train_toxicity_from_labels(
        documents, table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = repartition_if_needed(documents).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in repeated 200-byte substrings, with a digest of the remaining text."""
    return remove_repeats(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    return detect_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents."""
    return identify_languages(
        table(spark, data_dir, "pages"),
        train_text_model(table(spark, data_dir, "documents")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, and its first position in training."""
    documents = repartition_if_needed(table(spark, data_dir, "documents")).select(
        "doc_id", "source", word_count().alias("size")
    )
    document_sizes = stage(documents.withColumn("row", F.monotonically_increasing_id()))
    plan = plan_sources(document_sizes, recipe.assign_source_schedules(document_sizes))
    samples_by_row = stage(build_curriculum(document_sizes, plan)).groupBy("row")
    sample_stats = samples_by_row.agg(
        F.sum("taken").alias("taken"), F.min("position").alias("first_position")
    )
    targets = plan.select(source_key(), "source_size", "target")
    joined = skew_safe_join(
        document_sizes.select("*", source_key()), targets, ["key"], ["row"]
    ).join(sample_stats, "row", "left")
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "first_position",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then fetch each through the index and return its offset, length and checksum."""
    documents = table(spark, data_dir, "documents")
    return recipe.with_token_checksum(
        recipe.write_tokens(documents, ["doc_id"]).fetch(documents)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors, linking those with the same label and a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))

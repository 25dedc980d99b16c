"""Positive-unlabelled (PU) toxicity classifier, trained on confirmed toxic documents and unlabelled text.

Moderators only label toxic documents, so there are no negative examples. Unlabelled text is a mixture of both
classes, so the negative risk can be estimated by subtracting the positives' contribution, weighted by the class
prior, from the risk on all text. A flexible model can overfit and drive that estimate below zero, so it is clamped
at zero (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.arrays import (
    CHUNK_ROWS,
    run_start_mask,
    run_bounds,
    iter_text_chunks,
    to_list_array,
)
from hopline.llm.frames import skew_safe_join, stage, text_bytes
from hopline.llm.words import HashSet, Words
from hopline.runtime.storage import temporary_tables
from hopline.sources.tables import repartition_if_needed

# Word prefixes of these lengths are features alongside whole words, so inflected forms match known words.
STEM_LENGTHS = (4, 5)
# Minimum log-likelihood ratio in favour of the confirmed documents for a feature to be selected.
MIN_EVIDENCE = 5.0
# The sigmoid loss saturates far from the decision boundary, so initialise with two features giving a score of 0.5.
START_WEIGHT, START_BIAS = 2.0, -4.0
# Adam hyperparameters.
STEPS = 300
STEP_SIZE = 0.1
DECAYS = np.array([[0.9], [0.99]])


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over binary ``features``. Weights are non-negative, so padding a text cannot lower its score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return each text's toxicity probability, from 0 to 1. Null and empty texts get the minimum score."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = HashSet(self.features)
            for texts in batches:
                examples = SparseExamples.of(
                    _known_feature_indices(texts, vocabulary), np.ones(len(texts))
                )
                yield pa.array(_sigmoid(examples.sums(self.weights) + self.bias))

        return toxicity(text_bytes(text))


@dataclass(frozen=True)
class SparseExamples:
    """Sparse binary feature matrix in coordinate format. ``shares`` holds each row's normalised sample weight."""

    shares: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, feature_lists: pa.Array | pa.ChunkedArray, counts: np.ndarray) -> Self:
        rows = np.repeat(
            np.arange(len(feature_lists)),
            pc.list_value_length(feature_lists).to_numpy(),
        )
        return cls(
            counts / counts.sum(),
            rows,
            pc.list_flatten(feature_lists).to_numpy().astype(np.int64),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.shares))

    def loss_if_clean(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every example as clean.

        ``parameters`` holds the weights followed by the bias. The loss for the toxic label is 1 minus this loss.
        """
        scores = _sigmoid(self.sums(parameters) + parameters[-1])
        margin_gradient = self.shares * scores * (1 - scores)
        weight_gradient = np.bincount(
            self.columns, margin_gradient[self.rows], len(parameters) - 1
        )
        return (self.shares * scores).sum(), np.append(
            weight_gradient, margin_gradient.sum()
        )


@temporary_tables()
def train_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 60_000,
    max_features: int = 16_384,
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``confirmed`` as positives and all documents as unlabelled.

    ``prior`` is the fraction of toxic documents in the corpus. The features are the ``max_features`` words and stems
    most over-represented in the confirmed documents, based on counts over the whole corpus. Weights are fitted in
    NumPy on a deterministic sample of about ``max_confirmed`` confirmed and ``max_unlabelled`` unlabelled documents.

    Null texts are treated as empty and null ids never match. Duplicate documents count once per occurrence, while
    confirmations are deduplicated. Other columns are ignored. If there are no confirmed documents or the prior is 0,
    every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1")
    texts = documents.select("doc_id", text_bytes())
    toxic_ids = stage(
        confirmed.select("doc_id")
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    toxic = stage(skew_safe_join(texts, toxic_ids, ["doc_id"], ["text"], "left_semi"))
    toxic_count = toxic.count()
    total_count = texts.count()
    if not toxic_count or not prior:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -math.inf)

    features = _select_features(
        toxic,
        repartition_if_needed(texts),
        toxic_count / total_count,
        prior,
        max_features,
    )
    positives = _build_examples(toxic, toxic_count, max_confirmed, features)
    unlabelled = _build_examples(texts, total_count, max_unlabelled, features)
    return ToxicityModel(
        features, *fit_non_negative_risk(positives, unlabelled, prior, len(features))
    )


def fit_non_negative_risk(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise ``prior * R+(P) + max(0, R-(U) - prior * R-(P))`` under the sigmoid loss.

    ``R+`` and ``R-`` are the mean losses for the toxic and clean labels. Whenever the estimated clean risk is
    negative, the step performs gradient ascent on that term instead of descent on the total.
    """
    parameters = np.append(np.full(num_features, START_WEIGHT), START_BIAS)
    moments = np.zeros((2, num_features + 1))
    for step in range(1, STEPS + 1):
        positive_loss, positive_gradient = positives.loss_if_clean(parameters)
        unlabelled_loss, unlabelled_gradient = unlabelled.loss_if_clean(parameters)
        clean_risk = unlabelled_loss - prior * positive_loss
        clean_gradient = unlabelled_gradient - prior * positive_gradient
        gradient = (
            clean_gradient - prior * positive_gradient
            if clean_risk >= 0
            else -clean_gradient
        )
        moments = DECAYS * moments + (1 - DECAYS) * [gradient, gradient**2]
        first_moment, second_moment = moments / (1 - DECAYS**step)
        parameters -= STEP_SIZE * first_moment / (np.sqrt(second_moment) + 1e-8)
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sample_by_content(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` of ``row_count`` rows by content hash, or keep all rows if there are fewer."""
    return df.filter(
        F.pmod(F.xxhash64(*df.columns), F.lit(max(row_count, 1))) < sample_size
    )


def _extract_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs as two arrays, sorted by feature."""
    words = Words(texts)
    index_mask = np.uint64(CHUNK_ROWS - 1)
    tokens = [
        (words.owners, words.hashes()),
        *(words.stems(length) for length in STEM_LENGTHS),
    ]
    pairs = np.sort(
        np.concatenate(
            [
                hashes & ~index_mask | indices.view(np.uint64)
                for indices, hashes in tokens
            ]
        )
    )
    pairs = pairs[run_start_mask(pairs)]
    return (pairs & index_mask).view(np.int64), pairs & ~index_mask


def _known_feature_indices(texts: pa.Array, vocabulary: HashSet) -> pa.Array:
    """Return the vocabulary indices of the features present in each text."""
    arrays = [pa.array([], pa.list_(pa.int32()))]
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
        text_indices, features = _extract_features(chunk["text"].to_pylist())
        positions, feature_indices = vocabulary.find(features)
        indices_by_text = feature_indices[
            np.argsort(text_indices[positions], kind="stable")
        ].astype(np.int32)
        arrays.append(
            to_list_array(
                indices_by_text,
                np.bincount(text_indices[positions], minlength=len(chunk)),
            )
        )
    return pa.concat_arrays(arrays)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency, pre-aggregating across chunks before the shuffle."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        features = _extract_features(chunk["text"].to_pylist())[1].view(np.int64)
        bounds = run_bounds(features)
        return pa.record_batch(
            {"feature": features[bounds[:-1]], "texts": np.diff(bounds)}
        )

    for counts in batched(map(count_chunk, iter_text_chunks(batches)), 48):
        totals = (
            pa.Table.from_batches(counts)
            .group_by("feature", use_threads=False)
            .aggregate([("texts", "sum")])
        )
        yield from totals.rename_columns({"texts_sum": "texts"}).to_batches()


def _select_features(
    toxic: DataFrame, texts: DataFrame, base_rate: float, prior: float, top_k: int
) -> np.ndarray:
    """Select the ``top_k`` features whose confirmation rate most significantly exceeds the corpus ``base_rate``.

    A feature is eligible only if, given the prior, documents containing it are more likely toxic than not.
    """
    schema = "feature bigint, texts bigint"
    toxic_counts = (
        toxic.select("text")
        .mapInArrow(_count_features, schema)
        .selectExpr("feature", "texts", "0L")
    )
    corpus_counts = (
        texts.select("text")
        .mapInArrow(_count_features, schema)
        .selectExpr("feature", "0L", "texts")
    )
    by_feature = (
        toxic_counts.union(corpus_counts)
        .toDF("feature", "hits", "texts")
        .groupBy("feature")
    )
    counts = by_feature.agg(
        F.sum("hits").alias("hits"), (F.sum("texts") * base_rate).alias("expected")
    )
    candidates = counts.filter(F.col("hits") * prior >= F.col("expected") / 2).filter(
        "hits > expected"
    )
    scored = candidates.withColumn(
        "evidence", F.expr("hits * ln(hits / expected) - hits + expected")
    )
    selected = (
        scored.filter(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(top_k)
    )
    return np.array([row.feature for row in selected.collect()], np.int64).view(
        np.uint64
    )


def _build_examples(
    df: DataFrame, row_count: int, sample_size: int, features: np.ndarray
) -> SparseExamples:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashSet(features)
        for batch in batches:
            yield pa.record_batch(
                {"features": _known_feature_indices(batch["text"], vocabulary)}
            )

    encoded = (
        _sample_by_content(df, row_count, sample_size)
        .select("text")
        .mapInArrow(encode, "features array<int>")
    )
    # Sort so that floating-point sums during training are reproducible across runs.
    distinct = encoded.groupBy("features").count().orderBy("features").toArrow()
    return SparseExamples.of(distinct["features"], distinct["count"].to_numpy())

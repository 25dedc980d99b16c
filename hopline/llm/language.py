"""Identify the language of web pages by combining four signals with Bayes' rule.

Text alone is enough to classify a long page. Short pages also rely on the language declared in the markup, the domain
suffix of the URL, and the languages of other pages on the same host. The reliability of declarations and suffixes is
estimated from the crawl itself, since site templates often declare English regardless of their content.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm import urls
from hopline.llm.arrays import matrix_to_lists, odd_multipliers, iter_text_chunks
from hopline.llm.frames import skew_safe_join, stage, text_bytes
from hopline.llm.words import case_fold
from hopline.runtime.storage import keep, temporary_tables
from hopline.sources.tables import repartition_if_needed

# The model stores one value per language and hashed trigram, so these limits cap the broadcast at 64 MB.
MAX_LANGUAGES, TRIGRAM_BITS = 256, 16
# Weight of the prior, in pages, when an estimate is smoothed towards that of a broader group.
PRIOR_PAGES = 4.0
# Prior likelihood ratio: how much more likely a hint is on a page in the language it indicates.
HINT_ODDS = 20.0

# Country-code TLDs grouped by their dominant language.
TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>)|&#?\w++;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class TextModel:
    """The log-probability of each hashed character trigram in each of the ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-language log-likelihoods and the letter count of each text."""
        trigrams, offsets = _hash_trigrams(texts)
        letter_counts = np.diff(offsets)
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_index, log_probs in enumerate(self.log_probabilities):
            scores[letter_counts > 0, lang_index] = np.add.reduceat(
                log_probs[trigrams], offsets[:-1][letter_counts > 0]
            )
        # Each letter appears in three trigrams but should only count once.
        return scores / 3, letter_counts


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centered on each letter, and the offsets delimiting each text's hashes."""
    _, folded, text_offsets = case_fold(texts)
    prev_weight, center_weight, next_weight = odd_multipliers(3).astype(np.uint32)
    hashes = (
        folded[:-2] * prev_weight
        + folded[1:-1] * center_weight
        + folded[2:] * next_weight
    ) >> 32 - TRIGRAM_BITS
    letter_indices = np.flatnonzero(folded[1:-1] > ord("9"))
    return hashes[letter_indices].astype(np.int64), np.searchsorted(
        letter_indices, text_offsets
    )


def train_text_model(documents: DataFrame) -> TextModel:
    """Train a trigram model per ``lang`` on each document's full ``text``. Rows without a language are skipped."""
    labelled = documents.filter("lang IS NOT NULL").select(
        F.lower("lang").alias("lang"), text_bytes()
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for chunk in iter_text_chunks(batches):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist(), strict=True
            ):
                texts_by_language[languages.index(language)].append(text)
            for lang_index, texts in texts_by_language.items():
                totals[lang_index] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=1 << TRIGRAM_BITS
                )
        for lang_index, histogram in totals.items():
            yield pa.record_batch(
                {
                    "cell": lang_index << TRIGRAM_BITS | np.flatnonzero(histogram),
                    "seen": histogram[histogram > 0],
                }
            )

    sparse_counts = (
        repartition_if_needed(labelled)
        .mapInArrow(count_trigrams, "cell bigint, seen bigint")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.full((len(languages), 1 << TRIGRAM_BITS), 0.1)
    counts.ravel()[sparse_counts[0].to_numpy()] += sparse_counts[1].to_numpy()
    return TextModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, comments, tags and entities from HTML."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the primary language from the ``html`` tag, falling back to a ``Content-Language`` meta tag."""
    return F.lower(
        F.coalesce(
            *[
                F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
                for pattern in _LANG_DECLARATION_PATTERNS
            ]
        )
    )


@temporary_tables()
def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return the most likely ``language`` of each ``(page_id, url, html)`` row, with its posterior as ``confidence``.

    Also returns the signals: ``text_language``, ``declared_language``, ``suffix`` and ``host``. Each page casts a soft
    vote over the languages based on its text. A host's votes are smoothed towards those of the site's other hosts,
    which are smoothed towards the whole crawl's. A page's own vote is excluded from its host and hint counts.

    A missing signal, such as a null URL or HTML, favors no language, and a page with no signals gets the crawl's most
    common language. Ties are broken alphabetically. Each input row produces one output row and one vote, regardless
    of its id. Other columns are ignored. A model without languages returns nulls, and empty input returns no rows.
    """
    scored = stage(_score_page_text(pages, model))
    lang_indices = range(len(model.languages))
    vote_sums = F.array(
        *[
            F.coalesce(F.sum(F.col("vote")[lang_index]), F.lit(0.0))
            for lang_index in lang_indices
        ]
    ).cast("array<double>")
    crawl_totals = scored.agg(vote_sums).first()[0]

    enriched = scored
    for key in ("host", "site", "declared", "suffix"):
        votes = stage(
            scored.groupBy(key).agg(
                vote_sums.alias(f"{key}_votes"), F.count("*").alias("count")
            )
        )
        enriched = skew_safe_join(
            enriched,
            votes.drop("count"),
            [key],
            ["page_id", "text"],
            "left",
            counts=votes,
        )
    languages = F.lit(model.languages).cast("array<string>")
    crawl_votes = F.lit(crawl_totals).cast("array<double>")
    crawl_prior = F.lit(
        [
            (votes + 1) / (sum(crawl_totals) + len(crawl_totals))
            for votes in crawl_totals
        ]
    ).cast("array<double>")
    enriched = enriched.withColumn(
        "site_prior", _smoothed_shares("site_votes", "host_votes", crawl_prior)
    )
    enriched = enriched.withColumn(
        "prior", _smoothed_shares("host_votes", "vote", F.col("site_prior"))
    )
    language_by_suffix = {
        suffix: language
        for language, suffixes in TLDS_BY_LANGUAGE.items()
        for suffix in suffixes.split()
    }
    suffix_language = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(language_by_suffix)), F.lit(list(language_by_suffix.values()))
        ),
        "suffix",
    )
    enriched = enriched.withColumn("suggested", suffix_language)

    def log_joint(language: Column, lang_index: Column) -> Column:
        def hint_log_likelihood(votes_col: str, hint_col: str) -> Column:
            """Return the log frequency of the hint among the language's pages, smoothed with a pseudocount."""
            pseudocount = (
                F.when(F.col(hint_col) == language, HINT_ODDS).otherwise(1)
                * PRIOR_PAGES
                * crawl_prior[lang_index]
            )
            hint_count = F.col(votes_col)[lang_index] - F.col("vote")[lang_index]
            return F.coalesce(
                F.ln((hint_count + pseudocount) / (crawl_votes[lang_index] + 1)),
                F.lit(0.0),
            )

        hint_score = hint_log_likelihood(
            "declared_votes", "declared"
        ) + hint_log_likelihood("suffix_votes", "suggested")
        return F.ln(F.col("prior")[lang_index]) + F.col("text")[lang_index] + hint_score

    def get_top_language(scores_col: str) -> Column:
        return F.get(
            languages,
            (F.array_position(scores_col, F.array_max(scores_col)) - 1).cast("int"),
        )

    with_joint = enriched.withColumn(
        "joint", F.transform(languages, log_joint)
    ).withColumn("best", F.array_max("joint"))
    result = with_joint.select(
        "page_id",
        get_top_language("joint").alias("language"),
        F.expr(
            "try_divide(1, aggregate(joint, 0D, (total, score) -> total + exp(score - best))) AS confidence"
        ),
        F.when(F.col("letters") > 0, get_top_language("text")).alias("text_language"),
        F.col("declared").alias("declared_language"),
        "suffix",
        "host",
    )
    return keep(stage(result))


def _score_page_text(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return each page's hints, its ``text`` log-likelihoods, and their softmax as ``vote`` (zeros if no letters)."""
    languages = model.languages
    broadcast_log_probs = pages.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    with_host = repartition_if_needed(
        pages.select("page_id", "url", "html")
    ).withColumn("host", urls.host("url"))
    url_cols = (
        "host",
        urls.site("host").alias("site"),
        urls.suffix("host").alias("suffix"),
    )
    html_cols = declared_language("html").alias("declared"), text_bytes(
        extract_visible_text("html")
    )
    features = with_host.select("page_id", *url_cols, *html_cols)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            scores, letter_counts = TextModel(
                languages, broadcast_log_probs.value
            ).log_likelihoods(chunk["text"].to_pylist())
            odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
            votes = (
                odds / odds.sum(axis=1, keepdims=True) * (letter_counts[:, None] > 0)
            )
            score_cols = {
                "text": matrix_to_lists(scores),
                "vote": matrix_to_lists(votes),
                "letters": letter_counts,
            }
            yield pa.record_batch(
                dict(zip(chunk.schema.names, chunk.columns, strict=True)) | score_cols
            )

    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in features.drop("text").dtypes
    )
    return features.mapInArrow(
        score_batches,
        f"{passthrough_schema}, text array<double>, vote array<double>, letters bigint",
    )


def _smoothed_shares(votes_col: str, excluded_col: str, prior: Column) -> Column:
    """Normalize ``votes_col`` minus ``excluded_col``, smoothed towards ``prior``. Use ``prior`` if no votes remain."""
    remaining_votes = F.zip_with(
        votes_col,
        excluded_col,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    weights = F.zip_with(
        remaining_votes,
        prior,
        lambda count, probability: count + PRIOR_PAGES * probability,
    )

    def normalize(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.coalesce(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight, normalize),
        prior,
    )

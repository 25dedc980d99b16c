"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Texts are normalised into templates that replace these words with typed placeholders (slots). Sliding windows over the
document templates are hash-joined with those of the benchmark. Only a window that is at least half literal can seed a
match, since any two lists of numbers look alike. The match then extends through slot-heavy regions for as long as the
templates agree. Slot values must map consistently: if an item names the same person twice, a copy does too,
whereas a text that only shares its structure may not.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.arrays import (
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    to_list_array,
)
from hopline.llm.frames import skew_safe_join, stage, text_bytes
from hopline.llm.words import HashSet, Words
from hopline.runtime.storage import keep, temporary_tables
from hopline.sources.tables import repartition_if_needed

LITERAL, NUMBER, UNIT, NAME = range(4)
# Each view masks the token kinds up to its own value: none, quantities, or quantities and names. Names are detected
# by capitalisation, so the first two views also catch copies that were uppercased or lowercased.
VIEWS = (LITERAL, UNIT, NAME)

# English vocabulary by token kind. The literals are sentence starters that are not names even when capitalised.
KNOWN_WORDS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
        billion dozen""",
    UNIT: """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
        kilometre kilometres inch inches foot feet ft yard yards mile miles mph mg g kg gram grams kilogram kilograms
        ounce ounces oz pound pounds lb lbs ton tons ml l liter liters litre litres gallon gallons cup cups second
        seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro
        euros percent degree degrees""",
    LITERAL: """a an the this that these those each every all some it he she they we you i his her their its our my
        there what which who whom whose when where why how if then and but or so as at by for from in of on to with
        after before is are was were do does did can will not find let suppose given""",
}

# A Bloom filter drops windows absent from the benchmark before the shuffle. Its size is capped; saturating it only
# lets more false positives through to the join.
FILTER_BITS_PER_WINDOW, FILTER_PROBES = 128, 3
MIN_FILTER_BITS = 1 << 20
MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class Template:
    """Texts tokenised under one view. A token is a word or a slot of adjacent same-kind words, such as "1,200"."""

    view: int
    owners: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    def window_keys(self, width: int) -> np.ndarray:
        symbols = np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )
        return hash_windows(symbols, width).view(np.int64) ^ self.view

    def windows(
        self,
        ids: pa.Array,
        keys: np.ndarray,
        starts: np.ndarray,
        width: int,
        max_context: int,
    ) -> pa.RecordBatch:
        """Return a row for each window at ``starts`` that lies within a single text and is at least half literal.

        ``kinds`` and ``values`` include up to ``max_context`` tokens on each side, taken from adjacent windows that
        are mostly slots. ``lead`` is the offset of the window itself within these arrays.
        """
        cumulative_slots = lengths_to_offsets(self.kinds != LITERAL)
        is_seed = 2 * (cumulative_slots[width:] - cumulative_slots[:-width]) <= width
        starts = starts[
            is_seed[starts] & (self.owners[starts] == self.owners[starts + width - 1])
        ]
        text_idx = self.owners[starts]
        text_starts, text_ends = (
            np.searchsorted(self.owners, text_idx, side) for side in ("left", "right")
        )
        seed_starts = np.concatenate([[-1], np.flatnonzero(is_seed), [len(is_seed)]])
        seed_idx = np.searchsorted(seed_starts, starts)
        n_before = np.minimum(
            starts - np.maximum(seed_starts[seed_idx - 1] + 1, text_starts), max_context
        )
        n_after = np.minimum(
            np.minimum(seed_starts[seed_idx + 1] - 1, text_ends - width) - starts,
            max_context,
        )
        lengths = n_before + width + n_after
        token_idx = concat_ranges(starts - n_before, lengths)
        return pa.record_batch(
            {
                "id": ids.take(text_idx),
                "key": keys[starts],
                "view": np.full(len(starts), self.view),
                "at": starts - text_starts,
                "length": text_ends - text_starts,
                "lead": n_before,
                "kinds": to_list_array(self.kinds[token_idx], lengths),
                "values": to_list_array(self.values[token_idx].view(np.int64), lengths),
            }
        )


class Canonicaliser:
    """Builds templates by classifying words as numbers, units, names or literals."""

    def __init__(self):
        vocabulary = Words([word_list.encode() for word_list in KNOWN_WORDS.values()])
        self._known = HashSet(vocabulary.hashes())
        self._known_kinds = np.array(list(KNOWN_WORDS))[vocabulary.owners]

    def templates(self, texts: Sequence[bytes]) -> Iterator[Template]:
        words = Words(texts)
        hashes = words.hashes()
        first_pos = words.starts
        last_pos = words.starts + words.lengths - 1
        first_chars = words.folded[first_pos]
        is_capitalised = (words.points[first_pos] != first_chars) & (
            words.points[last_pos] == words.folded[last_pos]
        )
        kinds = is_capitalised * np.int8(NAME)
        kinds[(first_chars >= ord("0")) & (first_chars <= ord("9"))] = NUMBER
        word_idx, vocab_idx = self._known.find(hashes)
        kinds[word_idx] = self._known_kinds[vocab_idx]

        same_kind_idx = (
            np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
        )
        continuation_idx = same_kind_idx[
            first_pos[same_kind_idx] - last_pos[same_kind_idx - 1] == 2
        ]
        for view in VIEWS:
            merged_idx = continuation_idx[kinds[continuation_idx] <= view]
            slot_idx, counts = np.unique(
                merged_idx - np.arange(1, len(merged_idx) + 1), return_counts=True
            )
            tokens = np.delete(hashes, merged_idx)
            np.add.at(
                tokens,
                np.repeat(slot_idx, counts),
                mix64(hashes[merged_idx] + concat_ranges(1, counts).view(np.uint64)),
            )
            yield Template(
                view,
                np.delete(words.owners, merged_idx),
                np.delete(kinds * (kinds <= view), merged_idx),
                tokens,
            )


@temporary_tables()
def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 8
) -> DataFrame:
    """Find all matches where the ``text`` of a document and of an item share template windows of ``window`` tokens.

    Returns ``doc_id``, ``item_id``, ``matched_tokens`` (out of ``item_tokens``), the number of matched ``slots`` and
    ``changed_slots``, and ``conflicts``. A conflict is counted each time an item value maps to an additional
    value in the document, or two names in the item map to the same name.
    """
    benchmark_windows = stage(
        _template_windows(
            benchmark.select(F.col("item_id").alias("id"), text_bytes()).distinct(),
            window,
            None,
        )
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows)
    )
    # A match cannot extend further in a document than the longest context in the benchmark.
    max_context = benchmark_windows.agg(F.max(F.size("kinds") - window)).first()[0] or 0
    candidates = stage(
        _template_windows(
            repartition_if_needed(
                documents.select(F.col("doc_id").alias("id"), text_bytes())
            ),
            window,
            bloom_filter,
            max_context,
        )
    )
    bloom_filter.destroy()

    doc_columns = (
        f"{name} AS doc_{name}" for name in ("id", "at", "lead", "kinds", "values")
    )
    doc_windows = candidates.selectExpr("key", *doc_columns)
    item_windows = benchmark_windows.withColumnsRenamed(
        {"id": "item_id", "length": "item_tokens"}
    )
    joined = skew_safe_join(doc_windows, item_windows, ["key"], ["doc_id", "doc_at"])
    # Windows of one occurrence share an alignment offset (diagonal); other occurrences may have different slot values.
    group_keys = ["doc_id", "item_id", "view", "diagonal", "item_tokens"]
    tokens = _matched_tokens(
        joined.withColumn("diagonal", F.expr("doc_at - at")), group_keys, window
    )
    slot_mappings = F.collect_set(
        F.when(F.col("kind") != LITERAL, F.struct("token", "kind", "old", "new"))
    )
    aggregated = tokens.groupBy(*group_keys).agg(
        F.collect_set("token").alias("tokens"), slot_mappings.alias("filled")
    )

    def count_distinct_sql(slots_sql: str, value_sql: str) -> str:
        return f"size(array_distinct(transform({slots_sql}, slot -> {value_sql})))"

    name_slots = f"filter(filled, slot -> slot.kind = {NAME})"
    pair_hash = "xxhash64(slot.old, slot.new)"
    one_to_many_conflicts = f"{count_distinct_sql('filled', pair_hash)} - {count_distinct_sql('filled', 'slot.old')}"
    many_to_one_conflicts = f"{count_distinct_sql(name_slots, pair_hash)} - {count_distinct_sql(name_slots, 'slot.new')}"
    matches = aggregated.selectExpr(
        "doc_id",
        "item_id",
        "size(tokens) AS matched_tokens",
        "item_tokens",
        "size(filled) AS slots",
        "size(filter(filled, slot -> slot.old <> slot.new)) AS changed_slots",
        f"{one_to_many_conflicts} + {many_to_one_conflicts} AS conflicts",
    )
    return keep(stage(matches))


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    max_conflict_ratio: float = 0.1,
) -> DataFrame:
    """Flag whether each ``doc_id`` is ``contaminated`` by any ``(item_id, text)`` row of the benchmark.

    A document is contaminated if a single match covers ``min_tokens`` tokens, or all of a shorter item, with at most
    ``max_conflict_ratio`` conflicts per slot. Also returns ``n_items`` and the ``item_id``, ``coverage`` and
    ``changed_slots`` of the highest-coverage match. Ties are broken by fewest changed slots, then smallest id.

    Null texts and texts shorter than ``window`` words never match, on either side. Rows sharing an id, including a
    null id, are evaluated together and produce one row. Other columns are ignored. An empty benchmark marks all
    documents as clean, and empty ``documents`` produce an empty result.
    """
    leaks = benchmark_matches(documents, benchmark, window).filter(
        (F.col("matched_tokens") >= F.least("item_tokens", F.lit(min_tokens)))
        & (F.col("conflicts") <= max_conflict_ratio * F.col("slots"))
    )
    sort_key = F.expr(
        "struct(1 - matched_tokens / item_tokens AS missing, changed_slots, item_id)"
    )
    by_item = leaks.groupBy("doc_id", "item_id").agg(F.min(sort_key).alias("best"))
    by_doc = by_item.groupBy(F.col("doc_id").alias("leaked")).agg(
        F.count("*").alias("n"), F.min("best").alias("best")
    )
    joined = (
        documents.select("doc_id")
        .distinct()
        .join(by_doc, F.expr("doc_id <=> leaked"), "left")
    )
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(1 - best.missing, 0D) AS coverage",
        "best.changed_slots",
    )


def _matched_tokens(joined: DataFrame, columns: Sequence[str], width: int) -> DataFrame:
    """Extend each pair of matching windows to the first mismatch on either side and return one row per ``token``."""
    doc_pos = "i + doc_lead - lead"
    is_mismatch = f"kinds[i] <> doc_kinds[{doc_pos}] OR (kinds[i] = {LITERAL} AND values[i] <> doc_values[{doc_pos}])"
    low = "greatest(lead - doc_lead, 0)"
    high = "least(size(kinds), size(doc_kinds) + lead - doc_lead) - 1"
    with_mismatches = joined.withColumn(
        "breaks", F.expr(f"filter(sequence({low}, {high}), i -> {is_mismatch})")
    )
    first_pos = f"coalesce(array_max(filter(breaks, i -> i < lead)) + 1, {low})"
    last_pos = (
        f"coalesce(array_min(filter(breaks, i -> i >= lead + {width})) - 1, {high})"
    )
    aligned = with_mismatches.withColumn(
        "span", F.expr(f"sequence({first_pos}, {last_pos})")
    ).withColumn("i", F.explode("span"))
    return aligned.selectExpr(
        *columns,
        "at - lead + i AS token",
        "kinds[i] AS kind",
        "values[i] AS old",
        f"doc_values[{doc_pos}] AS new",
    )


def _template_windows(
    texts: DataFrame,
    width: int,
    bloom_filter: Broadcast | None,
    max_context: int = sys.maxsize,
) -> DataFrame:
    """Extract template windows from ``(id, text)`` rows, keeping only those that pass ``bloom_filter`` if given."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for chunk in iter_text_chunks(batches):
            for template in canonicaliser.templates(chunk["text"].to_pylist()):
                keys = template.window_keys(width)
                starts = (
                    np.arange(len(keys))
                    if bloom_filter is None
                    else _probe_bloom_filter(keys, bloom_filter.value)
                )
                yield template.windows(chunk["id"], keys, starts, width, max_context)

    window_fields = "key bigint, view bigint, at bigint, length bigint, lead bigint"
    token_fields = "kinds array<tinyint>, values array<bigint>"
    return texts.mapInArrow(
        extract_windows,
        f"id {dict(texts.dtypes)['id']}, {window_fields}, {token_fields}",
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window keys as a byte array. Probes use overlapping bit ranges of each key."""
    n_bits = min(
        max(
            1 << (FILTER_BITS_PER_WINDOW * windows.count()).bit_length(),
            MIN_FILTER_BITS,
        ),
        MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftright(key, {18 * probe}) & {n_bits - 1}"
        for probe in range(FILTER_PROBES)
    )
    by_word = windows.selectExpr(f"explode(array({probes})) AS bit").groupBy(
        F.shiftright("bit", 6).alias("word")
    )
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(keys: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    indices = np.arange(len(keys))
    for probe in range(FILTER_PROBES):
        bit_idx = (keys >> 18 * probe) & (8 * len(bitset) - 1)
        hits = np.flatnonzero(
            (bitset[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1).view(bool)
        )
        keys, indices = keys[hits], indices[hits]
    return indices

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from hopline.llm import queries, suffix_array
from hopline.llm.repeats import remove_repeats
from hopline.sources.tables import table
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows


def find_repeats_brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return ``(doc_id, n_bytes, spans, kept)`` per document by counting every window of ``length`` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                repeat_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        results.append((doc_id, len(text), spans, retained_bytes))
    return results


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    documents = collect_sorted_rows(
        table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in find_repeats_brute_force(
            documents, 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("depth", [5, 8, 12, 13, 14, 26, 50, 200])
def test_suffix_ranks_match_prefix_sort_order(depth):
    rng = random.Random(depth)
    text = b"".join(
        rng.choice([b"\0", b"\xff", b"ab" * depth, b"abc" * depth]) for _ in range(60)
    )
    prefixes = [
        text[offset : offset + depth] for offset in range(len(text) - depth + 1)
    ]
    block = {
        "text": np.frombuffer(text, np.uint8),
        "wanted": np.arange(len(text)) < len(prefixes),
    }
    for sort_step in suffix_array._plan_sorts(0, depth):
        ranks = sort_step.rank(sort_step.records(block, sort_step.positions(block)))
        sort_step.store(
            block,
            ranks.astype(">u4").view(np.uint8).reshape(-1, 4),
            np.bincount(ranks)[ranks] > 1,
        )
    rank_by_prefix = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert ranks.tolist() == [rank_by_prefix[prefix] for prefix in prefixes]


def test_finds_repeats_in_random_text_across_blocks_and_buckets(
    frame, monkeypatch, as_if_huge
):
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", 400)
    monkeypatch.setattr(suffix_array, "BUCKET_RECORDS", 150)
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("ab", [5, 1], k=rng.randrange(150))))
        for doc_id in range(120)
    ]
    expected = find_repeats_brute_force(rows, 28)
    assert (
        0.2
        < sum(len(retained_bytes) for *_, retained_bytes in expected)
        / sum(n_bytes for _, n_bytes, *_ in expected)
        < 0.8
    )
    assert_rows_equal(
        remove_repeats(frame(rows, DOCUMENTS_SCHEMA), 28).drop("text"), expected
    )


def test_remove_repeats_handles_edge_cases(frame, cluttered):
    at_threshold = generate_text(1, 50)[:200]
    below_threshold = generate_text(2, 50)[:199]
    split_text = generate_text(3, 60)
    long_text = generate_text(4, 40_000)
    texts = [
        *[None, "", "short", "short", "a" * 200, "b" * 201, "c" * 70_000],
        *[
            f"<{at_threshold}>",
            at_threshold,
            f"<{below_threshold}>",
            f"[{below_threshold}]",
            split_text,
            split_text[:180],
            split_text[180:],
        ],
        *[
            long_text,
            long_text[65_400:65_900],
            f"{generate_text(5, 50)}é",
            f"{generate_text(5, 50)}è",
        ],
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(6, 50)),
        (0, generate_text(7, 50)),
        (0, generate_text(7, 50)),
    ]
    result_df = remove_repeats(cluttered(frame(rows, DOCUMENTS_SCHEMA)))
    assert_rows_equal(result_df.drop("text"), find_repeats_brute_force(rows, 200))
    assert collect_sorted_rows(result_df.filter("doc_id IN (7, 16)"), "text") == [
        ("<>",),
        ("�",),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 100))]], ids=["no_documents", "no_repeats"]
)
def test_input_without_repeats_is_unchanged(frame, rows):
    assert_rows_equal(
        remove_repeats(frame(rows, DOCUMENTS_SCHEMA)).drop("text"),
        find_repeats_brute_force(rows, 200),
    )

import math
from collections import Counter

import pytest

from hopline.llm import queries, recipe
from hopline.llm.mixing import build_curriculum, plan_sources, word_count
from hopline.sources.tables import table
from tests.support import collect_by_key, collect_sorted_rows

SIZED = "doc_id bigint, source string, size bigint"
SCHEDULES = "source string, weights array<double>"


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute target sizes by capping one source at a time at three epochs and redistributing its excess."""
    targets = {
        source: sum(sizes.values()) * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    weights = dict(weights)
    while over_cap := [
        source for source in weights if targets[source] > 3 * sizes[source]
    ]:
        excess, targets[over_cap[0]] = (
            targets[over_cap[0]] - 3 * sizes[over_cap[0]],
            3 * sizes[over_cap[0]],
        )
        del weights[over_cap[0]]
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())
    return targets


def test_query_meets_targets_regardless_of_partitioning(spark, data_root, request):
    data_dir = f"{data_root}/sf0.001"
    documents = collect_by_key(
        table(spark, data_dir, "documents"), "doc_id", "source", "text"
    )
    actual = collect_by_key(
        queries.source_mix(spark, data_dir),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, (source, text) in documents.items():
        sizes[source] += len(text.encode().split())
        sampled_sizes[source] += actual[doc_id][3]
    targets = compute_reference_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))},
    )
    for doc_id, (source, text) in documents.items():
        size = len(text.encode().split())
        assert actual[doc_id][:3] == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= actual[doc_id][3] <= 3 * size
    assert sampled_sizes == pytest.approx(targets, abs=0.5)

    request.getfixturevalue("as_if_huge")
    assert (
        collect_by_key(
            queries.source_mix(spark, data_dir),
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
        )
        == actual
    )


def test_positions_follow_inverse_cdf_of_schedule(frame):
    inverse_cdfs = {
        "rising": math.sqrt,
        "falling": lambda quantile: 1 - math.sqrt(1 - quantile),
        "late": lambda quantile: 0.5 + math.sqrt(quantile) / 2,
        "steady": lambda quantile: quantile,
    }
    weights = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "steady": [1.0],
    }
    documents_df = frame([(n, list(weights)[n % 4], 10) for n in range(200)], SIZED)
    curriculum = build_curriculum(
        documents_df, plan_sources(documents_df, frame(weights.items(), SCHEDULES))
    ).collect()
    assert [row.position for row in curriculum] == sorted(
        row.position for row in curriculum
    )
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [row.position for row in curriculum if row.source == source]
        assert positions == pytest.approx(
            [inverse_cdf((n + 0.5) / 50) for n in range(50)]
        )


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(frame):
    sizes = {"B": 10, "a": 70, "b": 500, "é": 400, None: 95}
    documents_df = frame([(n, *pair) for n, pair in enumerate(sizes.items())], SIZED)
    targets = collect_by_key(
        plan_sources(documents_df, recipe.assign_source_schedules(documents_df)),
        "source",
        "target",
    )
    assert targets == pytest.approx(
        compute_reference_targets(sizes, dict(zip(sizes, (5, 2, 1, 5, 2), strict=True)))
    )
    capped_plan_df = plan_sources(
        documents_df,
        recipe.assign_source_schedules(documents_df),
        total=10**6,
        max_epochs=2,
    )
    assert collect_by_key(capped_plan_df, "source", "target") == {
        source: 2 * size for source, size in sizes.items()
    }


def test_handles_edge_case_rows(frame, cluttered):
    rows = [
        (1, None, 4),
        (1, None, 4),
        (None, None, 4),
        (2, None, 0),
        (3, None, None),
        (4, "empty", 0),
    ]
    documents_df = cluttered(
        frame([*rows, (5, "unscheduled", 9), (6, "off", 9), (7, "long", 10**12)], SIZED)
    )
    weights = [
        (None, [1.0]),
        (None, None),
        ("empty", [1.0]),
        ("off", [None, -1.0, math.nan]),
        ("long", [1.0, 1.0]),
    ]
    curriculum_df = build_curriculum(
        documents_df,
        plan_sources(documents_df, cluttered(frame(weights, SCHEDULES)), total=48),
    )
    assert curriculum_df.columns == documents_df.columns
    two_epoch_rows = [(doc_id, epoch, 4) for doc_id in (1, 1, None) for epoch in (0, 1)]
    assert Counter(
        collect_sorted_rows(curriculum_df, "doc_id", "epoch", "taken")
    ) == Counter([*two_epoch_rows, (7, 0, 24)])


def test_word_count_splits_on_ascii_whitespace_only(frame):
    expected = {None: 0, "": 0, " \n": 0, "a b\x0bc": 2, "x " * 300_000: 300_000}
    texts_df = frame([(text,) for text in expected], "text string")
    assert (
        collect_by_key(texts_df.withColumn("words", word_count()), "text", "words")
        == expected
    )


def test_handles_empty_input(frame):
    documents_df = frame([], SIZED)
    assert (
        collect_sorted_rows(
            build_curriculum(
                documents_df,
                plan_sources(
                    documents_df, recipe.assign_source_schedules(documents_df)
                ),
            )
        )
        == []
    )

"""Mix sources into a single training order, with source weights that vary over the course of training.

A source's schedule is a piecewise linear function, defined by weights at evenly spaced knots from the start of
training to the end. Its integral determines the source's share. The integral up to a position gives the number of
words that must have been consumed by then, and inverting it gives each document's position in training.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.frames import skew_safe_join, shuffle_partitions, stage
from hopline.runtime.storage import keep, temporary_tables


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def source_key() -> Column:
    """Return a null-safe join key for ``source``, aliased as ``key``."""
    return F.array(F.col("source").cast("string")).alias("key")


def _size() -> Column:
    return F.greatest(F.col("size").cast("bigint"), F.lit(0))


@temporary_tables()
def plan_sources(
    documents: DataFrame,
    schedules: DataFrame,
    total: float | None = None,
    max_epochs: float = 3,
) -> DataFrame:
    """Compute each source's target word count as ``(source, source_size, weights, target)``.

    ``documents`` has ``source`` and ``size``, and ``schedules`` has ``source`` and the array ``weights``. The budget
    of ``total`` words (by default, the corpus size) is allocated in proportion to mean weight. Targets are capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight until no target exceeds its cap.
    A capped source keeps the shape of its schedule.

    A null source is treated like any other. Null or negative sizes and weights count as 0, as does a missing schedule.
    A single weight defines a constant schedule. If a source has several schedules, the greatest array is used.
    """
    sizes = (
        documents.groupBy("source")
        .agg(F.sum(_size()).alias("source_size"))
        .withColumn("key", source_key())
    )
    cleaned_weights = F.expr(
        "transform(weights, weight -> greatest(nanvl(double(weight), 0D), 0D))"
    )
    source_schedules = schedules.groupBy(source_key()).agg(
        F.max(cleaned_weights).alias("weights")
    )
    knots = "if(size(weights) > 1, weights, array_repeat(coalesce(get(weights, 0), 0D), 2)) AS weights"
    scheduled = sizes.join(source_schedules, "key", "left").selectExpr(
        "source", "source_size", knots
    )
    sources = stage(
        scheduled.withColumn(
            "weight", F.element_at(_cumulative_areas(), -1) / (F.size("weights") - 1)
        )
    )

    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.sum("source_size"),
        )
        capped_count, capped_words, uncapped_weight, corpus_size = sources.agg(
            *aggregates
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = (
            (corpus_size if total is None else total) - (capped_words or 0)
        ) / uncapped_weight
        prev_capped_count = capped_count
    return keep(
        stage(
            sources.withColumn("target", F.least(cap, weight * words_per_weight)).drop(
                "weight"
            )
        )
    )


def build_curriculum(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return the documents in training order, repeated as required by the ``plan`` from :func:`plan_sources`.

    Each source is cycled through in a seeded random order until its target is met. Rows keep their columns and gain
    ``epoch`` (zero-based), the number of words ``taken`` and their ``position`` in training, from 0 to 1; existing
    columns with those names are overwritten. Only a source's last sample is truncated, so its ``taken`` values sum
    to its rounded target.

    Documents of size 0 or null are never sampled. ``doc_id`` only seeds the order and breaks ties, so it may be null,
    and duplicate rows are treated as separate documents. Empty input produces empty output.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        source_key(),
        _size().alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 32).alias(
            "draw"
        ),
    ).withColumn(
        "slice", F.shiftright(F.col("draw") * shuffle_partitions(documents), 32)
    )

    # Slice each source by hash range so that the running sum over a large source is spread across all tasks.
    slice_sizes = rows.groupBy("key", "slice").agg(
        F.sum("size").alias("size"), F.count("*").alias("count")
    )
    slice_start = F.sum("size").over(
        Window.partitionBy("key").orderBy("slice")
    ) - F.col("size")
    quotas = plan.select(
        source_key(),
        "source_size",
        "weights",
        _cumulative_areas(),
        F.expr("bigint(round(target)) AS quota"),
    )
    slice_offsets = stage(
        slice_sizes.select(
            "key", "slice", "count", slice_start.alias("slice_start")
        ).join(quotas, "key")
    )
    slice_window = Window.partitionBy("key", "slice").orderBy(
        "draw", "row.doc_id", "size"
    )
    running_totals = rows.withColumn(
        "reached",
        F.sum("size").over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    joined = skew_safe_join(
        running_totals,
        slice_offsets.drop("count"),
        ["key", "slice"],
        ["draw"],
        counts=slice_offsets,
    )

    within_quota = joined.withColumn(
        "offset", F.expr("slice_start + reached - size")
    ).filter("size > 0 AND offset < quota")
    samples = within_quota.withColumn(
        "epoch", F.explode(F.expr("sequence(0L, (quota - 1 - offset) DIV source_size)"))
    )
    with_offsets = samples.withColumn("first", F.expr("epoch * source_size + offset"))
    truncated = with_offsets.withColumn("taken", F.expr("least(size, quota - first)"))
    ordered = _with_schedule_position(
        truncated, F.expr("(first + taken / 2) / quota")
    ).orderBy("position", "key", "first")
    row = F.col("row")
    for name in ("epoch", "taken", "position"):
        row = row.withField(name, F.col(name))
    return ordered.select(row.alias("row")).select("row.*")


def _cumulative_areas() -> Column:
    """Return the cumulative trapezoidal integral of ``weights`` at each knot, assuming unit spacing."""
    merge_lambda = "(areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2)"
    return F.expr(
        f"aggregate(sequence(1, size(weights) - 1), array(0D), {merge_lambda})"
    ).alias("areas")


def _with_schedule_position(df: DataFrame, fraction: Column) -> DataFrame:
    """Add the ``position`` at which a schedule has consumed ``fraction`` of its words, by solving a quadratic."""
    with_area = df.withColumn("area", fraction * F.element_at("areas", -1))
    with_segment = with_area.withColumn(
        "leg", F.expr("size(filter(areas, so_far -> so_far < area)) - 1")
    )
    remaining_area = F.expr("area - areas[leg]")
    start_weight = F.expr("weights[leg]")
    slope = F.expr("weights[leg + 1]") - start_weight
    segment_offset = (
        2
        * remaining_area
        / (
            start_weight
            + F.sqrt(
                F.greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
                )
            )
        )
    )
    return with_segment.withColumn(
        "position", (F.col("leg") + segment_offset) / (F.size("weights") - 1)
    )

"""Mix data sources according to target weights that change over the course of training.

Training progress is a position from 0 to 1. A source's *schedule* is a piecewise linear function defined by its
weights at evenly spaced positions. The integral of the schedule determines how many words the source supplies, and
its shape determines when: a document is scheduled at the position where the source's cumulative demand reaches the
midpoint of that document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    nullif,
    regexp_count,
    sequence,
    size,
    sqrt,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tramfolio.llm.frames import hash_range_bucket, pack_columns, store, unpack_columns
from tramfolio.operators.joins import join_lookup
from tramfolio.operators.running import with_running_measures, total
from tramfolio.session import get_shuffle_partitions

# Maps a source's name and zero-based index to its schedule. Sources are indexed in code point order, nulls last.
Curriculum = Callable[[Column, Column], Column]

_CHUNKS_PER_TASK = 4


def round_robin_curriculum(*schedules: Sequence[float]) -> Curriculum:
    """Return a curriculum that assigns the schedules to sources in round-robin order."""
    return lambda _, index: get(
        array(*map(_schedule_literal, schedules)), (index % len(schedules)).cast("int")
    )


def per_source_curriculum(
    schedules: Mapping[str, Sequence[float]], default: Sequence[float] = (0,)
) -> Curriculum:
    """Return a curriculum that looks up schedules by source name, falling back to ``default``."""

    def curriculum(source: Column, _: Column) -> Column:
        cases = [
            when(source == name, _schedule_literal(weights))
            for name, weights in schedules.items()
        ]
        return coalesce(*cases, _schedule_literal(default))

    return curriculum


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float = 1.5,
    max_epochs: int = 2,
    columns: Sequence[str] = ("*",),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, with its ``columns``, range-sorted by training ``position``.

    A document's ``size`` is its word count. The sources share a budget of ``budget`` times the corpus word count.
    Each source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed
    among the other sources by weight. A source is read in a seeded random order, once per ``epoch``, until its
    rounded target is met. ``draws`` is the number of words sampled, which is the whole document except possibly in
    the source's last sample, and ``taken`` is a document's total draws across epochs.

    An unsampled document, such as one with null or empty text, gets a single row at the end, with epoch 0, zero
    draws and a null position. A null source is treated like any other, duplicate rows are separate documents, input
    columns that share a name with an output column are overwritten, and empty input gives empty output. The result
    does not depend on partitioning.
    """
    shuffle_hash = xxhash64(lit(seed), id_col, text_col)
    sized_df = pack_columns(
        docs,
        columns,
        # Non-null join key that sorts in the same order as the source, nulls last.
        origin=coalesce(concat(lit("+"), col(source_col).cast("string")), lit("~")),
        size=regexp_count(coalesce(text_col, lit("")), lit(r"\S++")).cast("bigint"),
        luck=shuffle_hash,
        chunk=hash_range_bucket(
            shuffle_hash, _CHUNKS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
        ),
    )

    # Compute running totals in chunks of the random order, so that no task has to hold an entire source.
    chunks_df = store(
        sized_df.groupBy("origin", "chunk").agg(F.sum("size").alias("size")),
        "source-chunks",
    )
    starts_df = chunks_df.select(
        "origin", "chunk", _preceding_size_sum(["origin"], "chunk").alias("chunk_start")
    )
    starts_df = join_lookup(
        starts_df,
        _compute_source_targets(chunks_df, curriculum, budget, max_epochs),
        ["origin"],
    )
    offsets_df = sized_df.withColumn(
        "start", _preceding_size_sum(["origin", "chunk"], "luck")
    ).join(starts_df, ["origin", "chunk"])

    quota = F.round("target").cast("bigint")

    def word_offset(epoch: Column | int) -> Column:
        return epoch * col("source_size") + col("chunk_start") + col("start")

    def words_drawn(epoch: Column | int) -> Column:
        return greatest(least("size", quota - word_offset(epoch)), lit(0))

    epoch = col("epoch")
    samples_df = (
        offsets_df.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumns(
            {
                "draws": words_drawn(epoch),
                "taken": sum(map(words_drawn, range(max_epochs))),
            }
        )
        .filter("draws > 0 OR epoch = 0")
        .withColumn(
            "share",
            when(col("draws") > 0, (word_offset(epoch) + col("draws") / 2) / quota),
        )
        .withColumn("position", _schedule_position(col("share")))
    )
    sorted_df = samples_df.orderBy(asc_nulls_last("position"), "luck", "origin")
    return unpack_columns(
        sorted_df,
        "size",
        "source_size",
        "target",
        "taken",
        "epoch",
        "draws",
        "position",
    )


def _schedule_literal(weights: Sequence[float]) -> Column:
    if not weights or min(weights) < 0:
        raise ValueError(
            "a schedule needs at least one weight, and none may be negative"
        )
    return lit(
        [float(weight) for weight in (weights if len(weights) > 1 else [*weights] * 2)]
    )


def _preceding_size_sum(keys: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - col("size")


def _compute_source_targets(
    chunks_df: DataFrame, curriculum: Curriculum, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, ``schedule``, cumulative ``areas`` at each schedule point, and ``target``."""
    sizes_df = store(
        chunks_df.groupBy("origin").agg(
            F.sum("size").alias("source_size"), lit(0).alias("mix")
        ),
        "sources",
    )
    numbered_df = with_running_measures(
        sizes_df, ["mix"], ["origin"], {"place": total(lit(1))}
    )
    source = substr(nullif("origin", lit("~")), lit(2))
    schedule = col("schedule")

    def cumulative_area(weight: Column, index: Column) -> Column:
        return aggregate(
            F.slice(schedule, 1, index + 1),
            -(schedule[0] + weight) / 2,
            lambda acc, w: acc + w,
        )

    sources_df = store(
        numbered_df.withColumn("schedule", curriculum(source, col("place") - 1))
        .withColumn("areas", transform(schedule, cumulative_area))
        .withColumn("weight", element_at("areas", -1) / (size(schedule) - 1))
        .withColumn("most", max_epochs * col("source_size")),
        "schedules",
    )
    target = least(
        col("most").cast("double"),
        col("weight") * _solve_words_per_weight(sources_df, budget),
    )
    return sources_df.select(
        "origin", "source_size", "schedule", "areas", target.alias("target")
    )


def _solve_words_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Return the words per unit of weight, redistributing the excess of capped sources until the rate converges."""
    rate = 0.0
    while True:
        is_capped = col("most") <= rate * col("weight")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        next_rate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _schedule_position(fraction: Column) -> Column:
    """Return the position where the area under the schedule reaches ``fraction`` of the total.

    Within one linear segment, this amounts to solving a quadratic equation.
    """
    target_area = fraction * element_at("areas", -1)
    segment = size(F.filter("areas", lambda area: area < target_area)) - 1
    remaining_area = target_area - get("areas", segment)
    start_weight = get("schedule", segment)
    end_weight = get("schedule", segment + 1)
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (
        segment + try_divide(2 * remaining_area, start_weight + weight_at_position)
    ) / (size("schedule") - 1)

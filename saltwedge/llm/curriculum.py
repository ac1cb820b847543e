"""Mix sources using weights that vary over the course of training.

A source's ``schedule`` gives its weight at evenly spaced times from 0 to 1, linearly interpolated. Its integral
determines how many tokens the source supplies, and its cumulative integral gives the demand up to any time. A
source's documents are shuffled and concatenated, once per pass. Each document's position is the time at which
cumulative demand reaches its midpoint, so sorting by position interleaves the sources as scheduled.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column, bind_once
from saltwedge.llm.expressions import prefix_scan, word_count
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.skew.ordering import with_row_index, with_exclusive_prefix_sum
from saltwedge.storage.scratch import materialise

# The key is two fixed-width numbers, so a row count also bounds the byte size of a lookup table keyed by document.
_DOCUMENT_KEY = ["doc_id", "content_hash"]


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to each distinct ``source``, in ascending order with nulls last."""
    ranked = with_row_index(
        docs.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source",
        schedule_array[(F.col("rank") % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_passes: int = 2,
    size: ColumnOrName | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``size``, its source's ``source_size`` and ``target``, and its ``positions`` in [0, 1].

    The sources share ``budget`` times the total document size. Each source is read at most ``max_passes`` times,
    and any shortfall is redistributed to the others by weight. Documents are never split, so a source misses its
    target by at most half a document. ``size`` defaults to the word count. The plan is deterministic.

    Null is treated as a regular source. Sources without a schedule supply nothing, and zero-size documents, such as
    null texts, get no position. Every row is a separate document, even if it is a duplicate or its id is null or
    not unique; ``content_hash`` distinguishes texts and sources that share an id. Empty input gives an empty plan,
    and other columns are ignored.
    """
    size = F.greatest(
        word_count() if size is None else as_column(size).cast("bigint"), F.lit(0)
    )
    # This only breaks ties between interchangeable duplicates, and lets a large group of them span many tasks.
    tiebreaker = F.monotonically_increasing_id().alias("serial")
    doc_sizes = materialise(
        _select_with_document_key(docs, F.col("source"), size.alias("size"), tiebreaker)
    )
    sources = _source_targets(doc_sizes, schedules, budget, max_passes)
    shuffled = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
    order_by = ["lot", *_DOCUMENT_KEY, "size", "serial"]
    doc_offsets = with_exclusive_prefix_sum(
        shuffled, "before", F.col("size"), order_by, by=["source"]
    )

    midpoints = F.expr(
        f"transform(sequence(0, {max_passes - 1}), pass -> pass * source_size + before + size / 2)"
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_midpoints,
        lambda midpoint: _inverse_cumulative_demand(midpoint / F.col("target")),
    )
    joined = null_safe_join(doc_offsets, sources, ["source"])
    return joined.select(
        *_DOCUMENT_KEY,
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def apply_curriculum(
    docs: DataFrame, plan: DataFrame, keep_position: bool = True
) -> DataFrame:
    """Return one row per document and planned ``position``, globally sorted by position.

    Rows with the same id, source and text are deduplicated, and the remaining row gets all of their positions.
    With ``keep_position``, the ``position`` column is added or replaced.
    """
    doc_positions = prepare_lookup_table(
        plan.filter("array_size(positions) > 0").select(*_DOCUMENT_KEY, "positions")
    )
    unique_docs = _deduplicate_documents(
        _select_with_document_key(docs, F.struct("*").alias("row")), plan
    )
    exploded = null_safe_join(unique_docs, doc_positions, _DOCUMENT_KEY).select(
        "row", F.explode("positions").alias("position")
    )
    ordered = exploded.orderBy("position", "row.doc_id", "row.source")
    if keep_position:
        ordered = ordered.withColumn(
            "row", F.col("row").withField("position", F.col("position"))
        )
    return ordered.select("row.*")


def _select_with_document_key(docs: DataFrame, *columns: Column) -> DataFrame:
    # xxhash64 skips nulls. Hashing the text first gives a non-null value, so it cannot be confused with the source.
    return docs.select(
        "doc_id",
        F.xxhash64(F.xxhash64("text"), "source").alias("content_hash"),
        *columns,
    )


def _deduplicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Deduplicate documents by key. Duplicate keys are found from the plan, so only their texts are shuffled."""
    duplicate_keys = prepare_lookup_table(
        plan.groupBy(*_DOCUMENT_KEY).count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return docs
    unique, duplicates = (
        null_safe_join(docs, duplicate_keys, _DOCUMENT_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(
        first_per_key(duplicates, _DOCUMENT_KEY, [F.col("row").cast("string")])
    )


def _source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Compute each source's token ``target``. ``demand`` is the cumulative integral of its schedule, in unit steps."""
    if budget < 0 or max_passes < 1:
        raise ValueError(
            "budget must not be negative, and max_passes must be at least 1"
        )
    weights_sql = "transform(CAST(schedule AS array<double>), w -> IF(w > 0 AND w < double('inf'), w, 0D))"
    valid_schedules = (
        schedules.filter("array_size(schedule) > 0")
        .groupBy("source")
        .agg(F.expr(f"max({weights_sql}) AS schedule"))
    )
    knots = F.expr(
        "IF(array_size(schedule) > 1, schedule, array_repeat(coalesce(schedule[0], 0D), 2))"
    )
    areas = F.expr(
        "transform(schedule, (weight, at) -> IF(at = 0, 0D, (schedule[at - 1] + weight) / 2))"
    )
    sources = prepare_lookup_table(
        null_safe_join(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            valid_schedules,
            ["source"],
            "left",
        )
        .withColumn("schedule", knots)
        .withColumn("demand", prefix_scan(areas, operator.add))
        .withColumn(
            "weight", F.expr("element_at(demand, -1) / (array_size(demand) - 1)")
        )
    )

    # Water-filling: increase the tokens per unit of weight until no more sources reach capacity.
    capacity = F.col("source_size") * float(max_passes)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = weight * level >= capacity
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_exhausted, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_exhausted, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(capacity, weight * level))
        level = next_level


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which a source's demand reaches ``fraction`` of its total. Demand is piecewise quadratic."""
    schedule = F.col("schedule")
    demand = F.col("demand")
    target_demand = fraction * F.element_at(demand, -1)

    def solve(step: Column) -> Column:
        intercept = schedule[step]
        slope = schedule[step + 1] - schedule[step]
        residual = target_demand - demand[step]
        offset = (
            2
            * residual
            / (
                intercept
                + F.sqrt(
                    F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
                )
            )
        )
        return (step + offset) / (F.array_size(demand) - 1)

    return bind_once(
        F.array_size(F.filter(demand, lambda cumulative: cumulative < target_demand))
        - 1,
        solve,
    )

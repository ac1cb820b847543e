"""Skew-tolerant window functions.

Operators are written once against the ``Windows`` interface. ``apply_group_windows`` uses native Spark windows for
normal groups, in a single shuffle, and splits oversized groups into slices so no task processes an entire hot key.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.skew.groups import max_group_rows, split_by_size
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.skew.ordering import assign_range_partitions
from saltwedge.storage.scratch import materialise, materialise_with_counts

Columns = Mapping[str, Column]

# Skip counting slices per group when the total number of slices is at or below this threshold.
_SLICE_COUNT_THRESHOLD = 1000


def alias_columns(columns: Columns) -> list[Column]:
    """Alias each column with its key in the mapping, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


@dataclass(frozen=True)
class Windows(ABC):
    """Window operations partitioned by ``keys``. ``order`` must be non-null and unique within each group."""

    keys: Sequence[str]
    order: Sequence[str]

    def within(self, *keys: str) -> Self:
        """Return a copy with additional partition keys."""
        return replace(self, keys=[*self.keys, *keys])

    @abstractmethod
    def total(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates computed over each row's entire group."""

    def before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the previous non-null value of each expression, excluding the current row."""
        return self._fold(rows, values, _last_value, backwards=False)

    def after(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the next non-null value of each expression, excluding the current row."""
        return self._fold(rows, values, _last_value, backwards=True)

    def running_count(self, rows: DataFrame, name: str, condition: Column) -> DataFrame:
        """Add a running count of the rows that match the condition, including the current row."""
        match_flag = F.when(condition, 1).otherwise(0).cast("bigint")
        prior_counts = self._fold(rows, {name: match_flag}, _sum, backwards=False)
        return prior_counts.withColumn(name, F.coalesce(name, F.lit(0)) + match_flag)

    @abstractmethod
    def _fold(
        self, rows: DataFrame, values: Columns, fold: "_Fold", backwards: bool
    ) -> DataFrame:
        """Aggregate each expression over all preceding rows, or over all following rows if ``backwards``."""


@dataclass(frozen=True)
class _Fold:
    """An aggregation in two forms: over an ordered window frame, and over unordered rows with a position column."""

    in_order: Callable[[Column], Column]
    grouped: Callable[[Column, Column, bool], Column]


def _last_non_null_by_position(value: Column, place: Column, backwards: bool) -> Column:
    return (F.min_by if backwards else F.max_by)(
        value, F.when(value.isNotNull(), place)
    )


_last_value = _Fold(
    lambda value: F.last(value, ignorenulls=True), _last_non_null_by_position
)
_sum = _Fold(F.sum, lambda value, place, backwards: F.sum(value))


@dataclass(frozen=True)
class _NativeWindows(Windows):
    """Native Spark windows, for groups known to fit in a single task."""

    def total(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def _fold(
        self, rows: DataFrame, values: Columns, fold: _Fold, backwards: bool
    ) -> DataFrame:
        order = map(F.desc_nulls_first if backwards else F.asc_nulls_first, self.order)
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {name: fold.in_order(value).over(window) for name, value in values.items()}
        )


@dataclass(frozen=True)
class _SlicedWindows(Windows):
    """Windows computed over consecutive slices of a group. ``slice_no`` must be non-decreasing in ``order``."""

    slice_no: Column

    def total(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        totals = prepare_lookup_table(
            rows.groupBy(*self.keys).agg(*alias_columns(aggregates))
        )
        return null_safe_join(rows.drop(*aggregates), totals, self.keys)

    def _fold(
        self, rows: DataFrame, values: Columns, fold: _Fold, backwards: bool
    ) -> DataFrame:
        # Add a seed row to each slice with the aggregate of all preceding slices. Its order columns are
        # null, so it sorts first. It is filtered out after the window has been evaluated.
        slice_column = f"_slice_of_{self.order[0]}"
        slice_keys = [*self.keys, slice_column]
        sliced = rows.withColumns({**values, slice_column: self.slice_no})
        slice_aggregates = sliced.groupBy(*slice_keys).agg(
            *(
                fold.grouped(F.col(name), F.struct(*self.order), backwards).alias(name)
                for name in values
            )
        )
        slice_aggregates, counts = materialise_with_counts(slice_aggregates)

        def apply_fold(df: DataFrame, windows: Windows) -> DataFrame:
            return windows._fold(
                df, {name: F.col(name) for name in values}, fold, backwards
            )

        if counts["rows"] <= _SLICE_COUNT_THRESHOLD:
            seeds = apply_fold(
                slice_aggregates, _NativeWindows(self.keys, [slice_column])
            )
        else:
            # A very large or sparsely numbered group can have too many slices for one task, so slice recursively.
            seeds = apply_group_windows(
                slice_aggregates, self.keys, apply_fold, order=[slice_column]
            )
        result = apply_fold(
            sliced.unionByName(seeds, allowMissingColumns=True),
            _NativeWindows(slice_keys, self.order),
        )
        return materialise(result.filter(F.isnotnull(self.order[0])).drop(slice_column))


def apply_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Windows], DataFrame],
    *,
    order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Apply ``transform`` to all groups of ``keys``, choosing the ``Windows`` implementation by group size.

    If ``order`` is a single integer column, slices are fixed-width ranges of it. Otherwise Spark samples the rows
    to range-partition them evenly. Select only the columns that ``transform`` needs beforehand, because oversized
    groups are materialised.
    """
    sequence_column = (
        order[0]
        if len(order) == 1 and dict(rows.dtypes)[order[0]] in ("int", "bigint")
        else None
    )
    normal, oversized = split_by_size(rows, keys, numbered_by=sequence_column)
    result = transform(normal, _NativeWindows(keys, order))
    if oversized is None:
        return result
    if sequence_column:
        slice_no = F.expr(f"{sequence_column} DIV {max_group_rows(rows.sparkSession)}")
    else:
        oversized = assign_range_partitions(oversized, *keys, *order)
        slice_no = F.col("_range")
    return result.unionByName(
        transform(oversized, _SlicedWindows(keys, order, slice_no)).drop("_range")
    )

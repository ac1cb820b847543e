"""Distributed prefix sums over a whole table or groups of any size, avoiding a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.storage.scratch import materialise


def assign_range_partitions(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition and materialise ``df``, adding a ``_range`` partition ID that increases with ``order_by``."""
    return materialise(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of an integer ``value`` over the group's preceding rows (0 for the first row).

    Rows are split into range partitions of similar size, so a large group spans many. Each partition computes
    a local prefix sum, offset using just one subtotal per partition and group. ``df`` should be narrow and
    cheap to compute, since Spark reads it twice to determine the range boundaries.
    """
    partitioned = assign_range_partitions(df, *by, *order_by)
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(value).alias("_offset"))
        .withColumn("_offset", _exclusive_prefix_sum(F.col("_offset"), by, ["_range"]))
    )
    return (
        null_safe_join(partitioned, prepare_lookup_table(offsets), [*by, "_range"])
        .withColumn(
            output_col,
            F.col("_offset") + _exclusive_prefix_sum(value, [*by, "_range"], order_by),
        )
        .drop("_range", "_offset")
    )


def with_row_index(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a global 0-based row index, ordered by ``order_by``."""
    return with_exclusive_prefix_sum(df, output_col, F.lit(1), order_by)


def _exclusive_prefix_sum(
    value: Column, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

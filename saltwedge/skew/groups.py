"""Separate groups that fit in one task from oversized groups.

Nearly all runs, sheets and stations are small, and one shuffle by key is the cheapest way to process them.
Operators that need a whole group in one partition first split off the oversized groups, which use a slower
fallback with the same result. The limit is the session setting ``spark.saltwedge.maxGroupRows``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName
from saltwedge.skew.joins import broadcast_if_small, null_safe_join
from saltwedge.storage.scratch import materialise_with_counts

MAX_GROUP_ROWS_SETTING = "spark.saltwedge.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000


class GroupsBySize(NamedTuple):
    """Rows split by group size. ``oversized`` is ``None`` if no group exceeds the limit."""

    ordinary: DataFrame
    oversized: DataFrame | None


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def split_by_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    limit: int | None = None,
    numbered_by: str | None = None,
) -> GroupsBySize:
    """Split off groups with more than ``limit`` rows. Triggers a Spark job that scans the key columns.

    ``numbered_by`` names an integer column that is unique within a group. If all its values lie between 1
    and the limit, no group can be oversized, which Parquet statistics can confirm without reading any rows.
    """
    limit = limit or max_group_rows(df.sparkSession)
    if numbered_by and df.filter(f"{numbered_by} NOT BETWEEN 1 AND {limit}").isEmpty():
        return GroupsBySize(df, None)
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {limit}")
        .drop("_rows")
    )
    hot_keys, counts = materialise_with_counts(hot_keys)
    if not counts["rows"]:
        return GroupsBySize(df, None)
    hot_keys = broadcast_if_small(hot_keys, counts["rows"])
    return GroupsBySize(
        null_safe_join(df, hot_keys, keys, "left_anti"),
        null_safe_join(df, hot_keys, keys, "left_semi"),
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``place``.

    For ``k`` up to 1000, Spark applies the limit in each input partition before the shuffle, so a hot key
    shuffles at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, treating nulls as equal. Limits rows before the shuffle like ``top_k_per_key``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

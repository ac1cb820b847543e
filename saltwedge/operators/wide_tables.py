"""Pivot map columns into arbitrarily wide tables, with one column per distinct source file header."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.storage.scratch import materialise_as_parquet

# Number of headers assigned to each group of files. A group may also use more frequent headers from earlier groups.
COLUMNS_PER_GROUP = 250


class WideTable(NamedTuple):
    """A table split into ``groups`` of rows, each containing only the ``schema`` columns that its rows use."""

    schema: StructType
    groups: list[DataFrame]


def pivot_map(df: DataFrame, map_column: str, prefix: str = "") -> DataFrame:
    """Replace a map column with one column per distinct key, ordered by the key's earliest position in any map.

    Case-insensitive name collisions get a numeric suffix, such as 'Notes (2)'.
    """
    return _expand_map_keys(
        df,
        map_column,
        _assign_column_names(_collect_key_stats(df, map_column), df.columns, prefix),
    )


def pivot_map_in_groups(df: DataFrame, map_column: str) -> WideTable:
    """Pivot like ``pivot_map``, but in groups, to avoid writing thousands of sparse columns for every row.

    Keys are ranked by descending frequency and each row is assigned to the group of its rarest key, so typical files
    form one narrow group. Parquet readers merge the groups by column name. ``df`` is scanned several times.
    """
    key_stats = _collect_key_stats(df, map_column)
    column_names = _assign_column_names(key_stats, df.columns)
    dtype = df.schema[map_column].dataType.valueType
    schema = StructType(
        [
            *df.drop(map_column).schema,
            *(StructField(name, dtype) for name in column_names.values()),
        ]
    )
    if len(column_names) <= COLUMNS_PER_GROUP:
        return WideTable(schema, [_expand_map_keys(df, map_column, column_names)])

    ranked_stats = sorted(
        key_stats, key=lambda stats: (-stats.rows, stats.layout, stats.key)
    )
    bands = [
        (stats.key, rank // COLUMNS_PER_GROUP)
        for rank, stats in enumerate(ranked_stats)
    ]
    with_keys = df.withColumn("_keys", F.map_keys(map_column))
    layouts = with_keys.select("_keys").distinct().withColumn("key", F.explode("_keys"))
    with_bands = null_safe_join(
        layouts,
        create_small_dataframe(df.sparkSession, bands, "key string, band int"),
        ["key"],
    )
    layouts = prepare_lookup_table(
        with_bands.groupBy("_keys").agg(F.max("band").alias("_group"))
    )
    grouped = (
        null_safe_join(with_keys, layouts, ["_keys"], "left")
        .drop("_keys")
        .fillna({"_group": 0})
    )
    grouped = materialise_as_parquet(grouped, "_group")

    keys_by_group = defaultdict(set, {0: set()})
    for group, key in layouts.select("_group", F.explode("_keys")).distinct().collect():
        keys_by_group[group].add(key)

    def pivot_group(group: int) -> DataFrame:
        group_column_names = {
            key: name
            for key, name in column_names.items()
            if key in keys_by_group[group]
        }
        return _expand_map_keys(
            grouped.filter(F.col("_group") == group).drop("_group"),
            map_column,
            group_column_names,
        )

    return WideTable(schema, [pivot_group(group) for group in sorted(keys_by_group)])


def _collect_key_stats(df: DataFrame, map_column: str) -> list[Row]:
    """Collect each map ``key`` with its earliest position (``place``), count (``rows``) and lowest ``layout`` hash."""
    keys = F.map_keys(map_column)
    counts = (
        df.select(keys.alias("keys"), F.xxhash64(keys).alias("layout"))
        .groupBy("keys", "layout")
        .count()
    )
    counts = counts.selectExpr(
        "layout", "count", "posexplode(keys) AS (place, key)"
    ).groupBy("key")
    return counts.agg(
        *map(
            F.expr,
            ("min(place) AS place", "sum(count) AS rows", "min(layout) AS layout"),
        )
    ).collect()


def _assign_column_names(
    key_stats: list[Row], existing_columns: Iterable[str], prefix: str = ""
) -> dict[str, str]:
    used_names = {name.lower() for name in existing_columns}
    column_names = {}
    for _, key in sorted((stats.place, stats.key) for stats in key_stats):
        candidates = chain(
            [prefix + key], (f"{prefix}{key} ({suffix})" for suffix in count(2))
        )
        column_names[key] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(column_names[key].lower())
    return column_names


def _expand_map_keys(
    df: DataFrame, map_column: str, column_names: Mapping[str, str]
) -> DataFrame:
    map_expr = F.col(map_column)
    return df.withColumns(
        {name: map_expr[key] for key, name in column_names.items()}
    ).drop(map_column)

"""Equi-joins that tolerate hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import quoted
from saltwedge.skew.bloom import split_by_bloom_filter
from saltwedge.skew.partitions import fan_out
from saltwedge.storage.scratch import materialise_with_counts, materialise_with_metrics

# Broadcast thresholds for lookup tables: row count and total bytes in string, binary and nested columns.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
# Target number of rows per key that a task receives from each side of a many-to-many join.
TILE_ROWS = 500


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal.

    Also use this wherever ``left`` may have a hot key. Adaptive execution splits a skewed join only if both
    sides come directly from a shuffle and no downstream step relies on its partitioning. A null-safe join is
    partitioned on derived expressions, so this holds even between two aggregations on the same keys.
    """
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is within the row limit; otherwise the join shuffles. Assumes narrow rows."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join and add a broadcast hint if it is small enough."""
    batch = JoinBatch.of(rows, rows.columns)
    return F.broadcast(batch.rows) if batch.is_small else batch.rows


@dataclass(frozen=True)
class JoinBatch:
    """A materialised batch of at most ``count`` rows whose ``keys`` are looked up in a much larger table.

    A plain join would shuffle that table. Instead, the keys are broadcast if the batch ``is_small``; otherwise a
    Bloom filter of the keys is broadcast. Either way, shuffle volume scales with the size of the batch.
    """

    rows: DataFrame
    keys: Sequence[str]
    count: int
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame | Self, keys: Sequence[str]) -> Self:
        """Materialise ``rows`` and measure the size of their keys. An existing batch is returned unchanged."""
        if isinstance(rows, cls):
            return rows
        dtypes = dict(rows.dtypes)
        variable_length_keys = [
            key
            for key in keys
            if dtypes[key].startswith(("string", "binary", "array", "map", "struct"))
        ]
        key_bytes_sql = " + ".join(
            [
                "0L",
                *(
                    f"nvl(octet_length(string({quoted(key)})), 0)"
                    for key in variable_length_keys
                ),
            ]
        )
        rows, metrics = materialise_with_metrics(
            rows, rows=F.count("*"), bytes=F.expr(f"nvl(sum({key_bytes_sql}), 0)")
        )
        is_small = (
            metrics["rows"] <= MAX_BROADCAST_ROWS
            and metrics["bytes"] <= MAX_BROADCAST_BYTES
        )
        return cls(rows, keys, metrics["rows"], is_small)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` to the batch's keys without shuffling it. The result may include false positives."""
        if self.is_small:
            return null_safe_join(
                table, F.broadcast(self.rows.select(*self.keys)), self.keys, "left_semi"
            )
        return split_by_bloom_filter(table, self.rows, self.keys, self.count)[0]

    def remove_from(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the batch (an exact anti join)."""
        batch_keys = self.rows.select(*self.keys)
        if self.is_small:
            return null_safe_join(
                table, F.broadcast(batch_keys), self.keys, "left_anti"
            )
        candidates, unmatched = split_by_bloom_filter(
            table, batch_keys, self.keys, self.count
        )
        return unmatched.union(
            null_safe_join(candidates, batch_keys, self.keys, "left_anti")
        )


def prefilter_by_batch(
    batch: DataFrame | JoinBatch, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialise a batch and prefilter a large table by its keys ahead of an exact join."""
    batch = JoinBatch.of(batch, keys)
    return batch.rows, batch.narrow(table)


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows with matching keys."""
    return null_safe_join(
        existing, updates.select(*keys), keys, "left_anti"
    ).unionByName(updates)


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform an 'inner', 'left', 'right' or 'full' join on a key that may be skewed on both sides.

    Such a key produces a huge output from a small input, which adaptive execution cannot predict. Salting
    splits its output into a grid of tiles: each left row joins one grid row and each right row one grid column,
    so every match occurs in exactly one tile. Both sides are read more than once.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    salt_grids = (
        tagged_keys.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.expr(f"ceil(count_if(is_left) / {TILE_ROWS}) AS _height"),
            F.expr(f"ceil(count_if(NOT is_left) / {TILE_ROWS}) AS _width"),
        )
        .filter("greatest(_height, _width) > 1")
    )
    salt_grids, counts = materialise_with_counts(salt_grids)
    if not counts["rows"]:
        return left.join(right, key, how)

    salt_grids = broadcast_if_small(salt_grids, counts["rows"])
    matched_grids = salt_grids.filter("_height > 0 AND _width > 0")
    salted_join = _salt_and_replicate(
        left, matched_grids, key, "_height", "_width"
    ).join(
        _salt_and_replicate(right, matched_grids, key, "_width", "_height"),
        [key, "_height", "_width"],
    )
    unsalted_join = left.join(salt_grids, key, "left_anti").join(
        right.join(salt_grids, key, "left_anti"), key, how
    )
    joined = unsalted_join.unionByName(salted_join.drop("_height", "_width"))
    # A hot key present on only one side has no matches, so its rows need no shuffle.
    for side, outer_join_types, other_axis in (
        (left, ("left", "full"), "_width"),
        (right, ("right", "full"), "_height"),
    ):
        if how in outer_join_types:
            unmatched = side.join(
                salt_grids.filter(f"{other_axis} = 0"), key, "left_semi"
            )
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _salt_and_replicate(
    rows: DataFrame, salt_grids: DataFrame, key: str, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each row to one bucket on ``salt_axis`` and replicate it to every bucket on ``replica_axis``."""
    hashable_columns = [
        quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    salted = (
        rows.join(salt_grids, key)
        .withColumn(salt_axis, F.pmod(F.xxhash64(*hashable_columns), F.col(salt_axis)))
        .withColumn(replica_axis, F.expr(f"explode(sequence(0L, {replica_axis} - 1))"))
    )
    return fan_out(salted, key, "_height", "_width")

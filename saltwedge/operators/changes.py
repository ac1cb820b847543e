"""Deduplication and change detection for loads that are upserted into a keyed table."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.labels import layer_key, station_key
from saltwedge.functions.times import whole_seconds
from saltwedge.functions.values import quoted
from saltwedge.operators.frames import decode_values
from saltwedge.schemas import MEASUREMENT_KEY
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import JoinBatch, null_safe_join, prefilter_by_batch
from saltwedge.skew.windows import Windows, apply_group_windows

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNTOUCHED = "untouched"
LOAD_ROW_KEY = ["load_id", "row_no"]
_LOAD_KEY = ["load_id", *MEASUREMENT_KEY]

DuplicatePolicy = Literal["first", "error"]


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys are found and the duplicate policy is 'error'."""


def find_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count (``copies``) and an ``is_first`` flag."""
    sort_key = F.struct(*order_by)
    key_counts = rows.groupBy(*keys).agg(
        F.count("*").alias("copies"), F.min(sort_key).alias("_first")
    )
    duplicates = null_safe_join(rows, key_counts.filter("copies > 1"), keys)
    return duplicates.withColumn("is_first", sort_key == F.col("_first")).drop("_first")


def enforce_duplicate_policy(
    duplicates: DataFrame, on_duplicate: DuplicatePolicy
) -> None:
    """Raise ``DuplicateKeyError`` if the policy is 'error' and ``find_duplicates`` returned any rows."""
    if on_duplicate not in ("first", "error"):
        raise ValueError(
            f"on_duplicate must be 'first' or 'error', not {on_duplicate!r}"
        )
    if on_duplicate == "error" and (examples := duplicates.take(3)):
        raise DuplicateKeyError(
            f"{duplicates.count()} rows share their key, for example {examples}"
        )


def resolve_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    on_duplicate: DuplicatePolicy = "first",
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. The 'error' policy raises on duplicates instead."""
    enforce_duplicate_policy(
        find_duplicates(rows.select(*keys, *order_by), keys, order_by), on_duplicate
    )
    return first_per_key(rows, keys, order_by)


def shared_columns(
    incoming_cols: Iterable[str], stored: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the sorted non-key columns present in both a load and the stored table."""
    return sorted(set(incoming_cols) & set(stored.columns) - set(keys))


def compare_rows(
    incoming: DataFrame | JoinBatch,
    stored: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str] | None = None,
    merge_maps: bool = True,
) -> DataFrame:
    """Return each incoming row as it would be after the upsert, with its ``outcome`` and ``changed_columns``.

    Incoming values, including missing ones, overwrite ``columns`` (all incoming columns by default). Other stored
    columns are preserved. With ``merge_maps``, so are stored map entries whose keys are not in the incoming map.
    All representations of a missing value compare equal. The stored table is prefiltered before the shuffle.
    """
    incoming, stored = prefilter_by_batch(incoming, stored, keys)
    update_cols = shared_columns(
        incoming.columns if columns is None else columns, stored, keys
    )
    preserved_cols = [
        name for name in stored.columns if name not in (*keys, *update_cols)
    ]
    map_cols = [
        name
        for name, dtype in stored.dtypes
        if name in update_cols and dtype.startswith("map")
    ]

    old_values = F.struct(*map(quoted, update_cols)).alias("_old")
    existing = decode_values(stored, keys).select(
        *keys, *map(quoted, preserved_cols), old_values
    )
    joined = null_safe_join(
        decode_values(incoming.drop(*preserved_cols), keys), existing, keys, "left"
    )
    joined = joined.withColumns(
        {name: _merge_with_stored_map(quoted(name)) for name in map_cols if merge_maps}
    )

    comparisons = (
        _equals_stored_sql(quoted(name), is_map=name in map_cols)
        for name in update_cols
    )
    matches = F.expr(f"CAST(array({', '.join(comparisons)}) AS array<boolean>)")
    changed_cols = F.zip_with(
        F.lit(update_cols),
        matches,
        lambda name, match: F.when(F.isnotnull("_old") & ~match, name),
    )
    outcome = (
        F.when(F.isnull("_old"), INSERTED)
        .when(F.array_contains(matches, False), UPDATED)
        .otherwise(UNCHANGED)
    )
    return joined.withColumns(
        {"outcome": outcome, "changed_columns": F.array_compact(changed_cols)}
    ).drop("_old")


def _equals_stored_sql(column: str, is_map: bool) -> str:
    """Build SQL comparing a column to its stored value. Spark cannot compare maps, so use their sorted entries."""
    template = (
        "sort_array(map_entries(map_filter({}, (key, value) -> value IS NOT NULL)))"
        if is_map
        else "{}"
    )
    return f"{template.format(column)} <=> {template.format('_old.' + column)}"


def _merge_with_stored_map(map_column: str) -> Column:
    preserved_entries = f"map_filter(_old.{map_column}, (key, value) -> NOT map_contains_key({map_column}, key))"
    return F.expr(
        f"coalesce(map_concat({preserved_entries}, {map_column}), {map_column})"
    )


def normalise_keys(loads: DataFrame) -> DataFrame:
    """Normalise the key columns of incoming measurements to their stored format."""
    return loads.withColumns(
        {
            "station_id": station_key("station_id"),
            "sampled_at": whole_seconds("sampled_at"),
            "layer": layer_key("layer"),
        }
    )


def find_duplicate_load_keys(loads: DataFrame) -> DataFrame:
    """Return rows whose key is duplicated within the same load. A redelivered row counts once."""
    rows = (
        normalise_keys(loads)
        .select(*LOAD_ROW_KEY, *MEASUREMENT_KEY, "source_file")
        .distinct()
    )
    duplicates = find_duplicates(rows, _LOAD_KEY, ["row_no"])
    return duplicates.select(
        *LOAD_ROW_KEY, *MEASUREMENT_KEY, "copies", "is_first", "source_file"
    )


def deduplicate_within_loads(
    loads: DataFrame, on_duplicate: DuplicatePolicy = "first"
) -> DataFrame:
    """Keep the first row per load and normalised key. The 'error' policy raises on duplicates instead."""
    if on_duplicate != "first":
        enforce_duplicate_policy(find_duplicate_load_keys(loads), on_duplicate)
    return first_per_key(normalise_keys(loads), _LOAD_KEY, ["row_no"])


def get_latest_rows(loads: DataFrame) -> DataFrame:
    """Return the first row from the latest load for each normalised key, i.e. the one left after all upserts."""
    return first_per_key(
        normalise_keys(loads), MEASUREMENT_KEY, [F.desc("load_id"), "row_no"]
    )


def drop_superseded(incoming: DataFrame | JoinBatch, lineage: DataFrame) -> DataFrame:
    """Drop ``get_latest_rows`` rows whose key was already written by a newer load or an earlier row of their load.

    ``lineage`` holds the ``load_id`` and ``row_no`` that last supplied each key. ``is_noted`` flags that exact row.
    """
    incoming, lineage = prefilter_by_batch(incoming, lineage, MEASUREMENT_KEY)
    stored_versions = lineage.select(
        *MEASUREMENT_KEY, F.struct(*LOAD_ROW_KEY).alias("_held")
    )
    is_current = "_held.load_id IS NULL OR load_id > _held.load_id OR (load_id = _held.load_id AND row_no <= _held.row_no)"
    current = null_safe_join(incoming, stored_versions, MEASUREMENT_KEY, "left").filter(
        is_current
    )
    return current.withColumn(
        "is_noted", F.struct(*LOAD_ROW_KEY).eqNullSafe(F.col("_held"))
    ).drop("_held")


def detect_changes(loads: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each load independently with the stored table and return its 'new' and 'changed' rows."""
    compared = compare_rows(deduplicate_within_loads(loads), stored, MEASUREMENT_KEY)
    outcome = (
        F.when(F.col("outcome") == INSERTED, "new")
        .otherwise("changed")
        .alias("outcome")
    )
    changes = compared.filter(F.col("outcome") != UNCHANGED)
    return changes.select(*LOAD_ROW_KEY, *MEASUREMENT_KEY, outcome, "changed_columns")


def count_load_outcomes(loads: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each load's input rows, duplicate rows, and inserted, updated and unchanged keys.

    To avoid replaying the loads sequentially, each row is compared with the most recent earlier load that
    contains its key, or with the stored table if there is none.
    """
    values = F.struct(*shared_columns(loads.columns, stored, MEASUREMENT_KEY))
    incoming = decode_values(deduplicate_within_loads(loads), _LOAD_KEY).select(
        *_LOAD_KEY, values.alias("sent")
    )
    incoming, stored = prefilter_by_batch(incoming, stored, MEASUREMENT_KEY)

    def compare_with_previous_load(rows: DataFrame, key_windows: Windows) -> DataFrame:
        return key_windows.before(rows, earlier=F.col("sent")).selectExpr(
            *_LOAD_KEY,
            "sent = earlier AS repeats_earlier",
            "IF(earlier IS NULL, sent, NULL) AS first_sent",
        )

    compared = apply_group_windows(
        incoming, MEASUREMENT_KEY, compare_with_previous_load, order=["load_id"]
    )
    existing = decode_values(stored, MEASUREMENT_KEY).select(
        *MEASUREMENT_KEY, values.alias("stored")
    )
    is_unchanged = F.expr("coalesce(repeats_earlier, first_sent = stored)")
    outcome_counts = (
        null_safe_join(compared, existing, MEASUREMENT_KEY, "left")
        .groupBy("load_id")
        .agg(
            F.count_if(is_unchanged.isNull()).alias(INSERTED),
            F.count_if(~is_unchanged).alias(UPDATED),
            F.count_if(is_unchanged).alias(UNCHANGED),
        )
    )
    row_counts = (
        normalise_keys(loads)
        .groupBy(*_LOAD_KEY)
        .agg(F.count_distinct("row_no").alias("copies"))
        .groupBy("load_id")
        .agg(
            F.expr("sum(copies) AS rows_in"),
            F.expr("sum(IF(copies > 1, copies, 0)) AS duplicate_rows"),
        )
    )
    return row_counts.join(outcome_counts, "load_id")

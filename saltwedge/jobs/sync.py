"""Incrementally sync the warehouse with new, modified and deleted workbooks.

A full load keeps the first row per key, ordered by path, sheet and row across all workbooks. To get the same result
incrementally, the store tracks each file's current version in a ledger. Each table also has an *offers* table of
candidates, recording which workbook versions contain which keys. A candidate is active while its version is in the
ledger. When a file changes, only the keys in its old or new version are recomputed. If a key is reassigned to an
unchanged workbook, its row is read from the decoded workbook cache. Keys with no candidates left are not modified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge import schemas
from saltwedge.jobs.decoded_workbooks import (
    VERSION_KEY,
    open_versions,
    read_cached_sheets,
    with_digest,
)
from saltwedge.jobs.publishing import side_by_side
from saltwedge.jobs.upsert import upsert
from saltwedge.jobs.warehouse import (
    TABLE_KEYS,
    MEASUREMENTS,
    STATIONS,
    derived_columns,
    storable_columns,
)
from saltwedge.operators import harmonise
from saltwedge.operators.frames import conform_to_schema, union_tables
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import JoinBatch, null_safe_join, prefilter_by_batch
from saltwedge.sources.folders import is_listing, may_have_extension, with_contents
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.storage.scratch import materialise, materialise_with_counts
from saltwedge.storage.store import Store

LEDGER = "workbook_ledger"
LOADED = "loaded"
UNREADABLE = "unreadable"
IGNORED = "ignored"
GONE = "gone"

_PATH_KEY = ["file_path"]
_FILE_METADATA_COLUMNS = ["file_path", "file_length", "modified_at"]
_FILE_STATE_SCHEMA = {
    "file_path": "string",
    "file_length": "bigint",
    "modified_at": "timestamp_ntz",
    "digest": "string",
    "read_problem": "string",
}
_COUNT_COLUMNS = [
    "measurement_rows",
    "measurements_stored",
    "station_rows",
    "stations_stored",
]
_LEDGER_SCHEMA = (
    _FILE_STATE_SCHEMA
    | {"status": "string", "problem": "string"}
    | dict.fromkeys(_COUNT_COLUMNS, "bigint")
)
_ROW_ORDER = [*VERSION_KEY, "sheet_no", "sheet_name", "row_no"]


@dataclass(frozen=True)
class _SyncTarget:
    """A warehouse table, its source sheet role, and the names of its offers table and ledger count columns."""

    name: str
    role: str
    harmonised: Callable[..., DataFrame]
    offers: str
    rows_count: str
    stored_count: str


_SYNC_TARGETS = (
    _SyncTarget(
        MEASUREMENTS,
        harmonise.MASTER,
        harmonise.master_rows,
        "measurement_offers",
        *_COUNT_COLUMNS[:2],
    ),
    _SyncTarget(
        STATIONS,
        harmonise.STATION,
        harmonise.station_rows,
        "station_offers",
        *_COUNT_COLUMNS[2:],
    ),
)


def sync_workbooks(files: DataFrame, store: Store, aliases: DataFrame) -> None:
    """Ingest a batch of files within the store's open transaction. Writes nothing if no file is new or changed.

    ``files`` is either a subset of a ``workbooks`` table or a complete listing without file contents. For a listing,
    only workbooks whose size or modification time changed are read, and files no longer listed are marked as deleted.
    """
    ledger = (
        store.read(LEDGER)
        if LEDGER in store
        else create_small_dataframe(store.spark, [], schemas.to_ddl(_LEDGER_SCHEMA))
    )
    active_files = ledger.filter(F.col("status") != GONE)
    deleted_paths = active_files.select(*_PATH_KEY).limit(0)
    if is_listing(files):
        listing = materialise(files)
        # Retry files that previously failed to read.
        processed = active_files.filter(
            F.isnull("read_problem") | F.isnotnull("digest")
        ).select(*_FILE_METADATA_COLUMNS)
        files = with_contents(
            null_safe_join(listing, processed, _FILE_METADATA_COLUMNS, "left_anti"),
            "file_path",
        )
        deleted_paths = _find_deleted_paths(listing, active_files)

    new_states = null_safe_join(
        _latest_file_states(files),
        active_files.select(*_FILE_STATE_SCHEMA),
        list(_FILE_STATE_SCHEMA),
        "left_anti",
    )
    changed = JoinBatch.of(
        union_tables([new_states, deleted_paths.withColumn("status", F.lit(GONE))]),
        _PATH_KEY,
    )
    if not changed.count and LEDGER in store:
        return
    new_versions = changed.rows.filter(
        F.isnull("status") & may_have_extension("file_path", ".xlsx")
    )
    surveys = open_versions(
        new_versions.select(*VERSION_KEY, "read_problem"), with_digest(files), store
    )
    old_versions = null_safe_join(
        changed.narrow(ledger).filter(F.col("status") == LOADED),
        changed.rows.select(*_PATH_KEY),
        _PATH_KEY,
        "left_semi",
    )
    old_versions, counts = materialise_with_counts(old_versions.select(*VERSION_KEY))
    old_sheets = read_cached_sheets(old_versions, store) if counts["rows"] else None

    batch = _SyncBatch(
        store, aliases, ledger, changed.rows, materialise(surveys.sheets), old_sheets
    )
    count_deltas = side_by_side(
        store.spark, *(partial(batch.update, target) for target in _SYNC_TARGETS)
    )
    entries = _build_ledger_entries(
        ledger, changed.rows, union_tables([*count_deltas, surveys.unreadable])
    )
    side_by_side(
        store.spark,
        partial(store.put, LEDGER, entries, _PATH_KEY),
        partial(surveys.remember, store),
    )


def read_ledger(store: Store) -> DataFrame:
    """Return each non-deleted file's ``status``, ``problem``, and source and stored row counts per table."""
    return (
        store.read(LEDGER)
        .filter(F.col("status") != GONE)
        .select("file_path", "status", *_COUNT_COLUMNS, "problem")
    )


@dataclass(frozen=True)
class _SyncBatch:
    """A batch of changed files (``seen``), their current ``sheets``, and any previous sheets (``withdrawn``)."""

    store: Store
    aliases: DataFrame
    ledger: DataFrame
    seen: DataFrame
    sheets: DataFrame
    withdrawn: DataFrame | None

    def update(self, target: _SyncTarget) -> DataFrame:
        """Update one table and its offers table. Return count deltas by path for batch rows and reassigned keys."""
        keys = TABLE_KEYS[target.name]
        rows, counts = materialise_with_counts(self._rows(target, self.sheets))
        candidates = rows.select(*keys, *VERSION_KEY)
        existing = self._held_offers(target, candidates)
        reassigned = materialise(self._changes_of_hands(keys, existing, candidates))
        winners = reassigned.select(*keys, "after.*").filter("file_path IS NOT NULL")
        candidate_rows = rows
        if self.withdrawn is not None:
            fallbacks = null_safe_join(
                winners.select(*VERSION_KEY).distinct(),
                self.seen.select(*_PATH_KEY),
                _PATH_KEY,
                "left_anti",
            )
            if not fallbacks.isEmpty():
                candidate_rows = rows.unionByName(
                    materialise(
                        self._rows(target, read_cached_sheets(fallbacks, self.store))
                    )
                )

        # With no existing candidates, each key takes its first row, so skip joining the wide rows to the winners.
        winning_rows = (
            candidate_rows
            if existing.isEmpty()
            else null_safe_join(
                candidate_rows, winners, [*keys, *VERSION_KEY], "left_semi"
            )
        )
        incoming = first_per_key(winning_rows, keys, _ROW_ORDER).drop(*_ROW_ORDER)
        derived = derived_columns(self.store, target.name, candidate_rows)
        new_candidates = null_safe_join(
            candidates.distinct(), existing, candidates.columns, "left_anti"
        )
        upsert(
            self.store,
            target.name,
            incoming,
            keys,
            derived=derived,
            merge_maps=False,
            expected_rows=counts["rows"],
        )
        self.store.append(
            target.offers, new_candidates, bucket_by=keys, expected_rows=counts["rows"]
        )
        return union_tables(
            [
                rows.selectExpr("file_path", f"1L AS {target.rows_count}"),
                reassigned.filter("after IS NOT NULL").selectExpr(
                    "after.file_path", f"1L AS {target.stored_count}"
                ),
                reassigned.filter("before IS NOT NULL").selectExpr(
                    "before.file_path", f"-1L AS {target.stored_count}"
                ),
            ]
        )

    def _rows(self, target: _SyncTarget, sheets: DataFrame) -> DataFrame:
        # A later workbook may use any alias, so create new tables with every alias's target column.
        alias_targets = self.aliases.filter(F.col("sheet_role") == target.role).select(
            "target_name", "target_type"
        )
        columns = storable_columns(
            self.store, target.name, dict(sorted(alias_targets.collect()))
        )
        headers = harmonise.header_cells(
            sheets.filter(harmonise.has_role(target.role)), self.aliases
        )
        return target.harmonised(sheets, headers, columns)

    def _held_offers(self, target: _SyncTarget, candidates: DataFrame) -> DataFrame:
        """Return the previously active candidates for the keys in this batch's new or old workbook versions."""
        if target.offers not in self.store:
            return candidates.limit(0)
        keys = TABLE_KEYS[target.name]
        affected_keys = candidates.select(*keys)
        if self.withdrawn is not None:
            affected_keys = affected_keys.union(
                self._rows(target, self.withdrawn).select(*keys)
            )
        affected_keys = JoinBatch.of(affected_keys.distinct(), keys)
        stored = affected_keys.narrow(
            self.store.read(target.offers, for_keys_of=affected_keys.rows)
        )
        stored, ledger = prefilter_by_batch(
            null_safe_join(stored, affected_keys.rows, keys, "left_semi"),
            self.ledger,
            _PATH_KEY,
        )
        return null_safe_join(
            stored, ledger.select(*VERSION_KEY), VERSION_KEY, "left_semi"
        )

    def _changes_of_hands(
        self, keys: list[str], existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        """Return the keys whose winning version differs ``before`` and ``after`` this batch. Either may be null."""
        version = F.struct(*VERSION_KEY)
        existing = null_safe_join(
            existing,
            self.seen.selectExpr("file_path", "true AS is_seen"),
            _PATH_KEY,
            "left",
        )
        candidates = [
            existing.withColumns(
                {"before": version, "after": F.when(F.isnull("is_seen"), version)}
            ),
            incoming.withColumn("after", version),
        ]
        winners = (
            union_tables(candidates)
            .groupBy(*keys)
            .agg(F.min("before").alias("before"), F.min("after").alias("after"))
        )
        return winners.filter("NOT before <=> after")


def _latest_file_states(files: DataFrame) -> DataFrame:
    """Return the latest state of each path in a batch. Non-workbook files are not read."""
    non_workbooks = files.filter(~may_have_extension("file_path", ".xlsx")).drop(
        "read_problem"
    )
    states = conform_to_schema(with_digest(files), _FILE_STATE_SCHEMA).union(
        conform_to_schema(non_workbooks, _FILE_STATE_SCHEMA)
    )
    return first_per_key(states, _PATH_KEY, [F.desc("modified_at"), "digest"])


def _find_deleted_paths(listing: DataFrame, active_files: DataFrame) -> DataFrame:
    """Return the paths missing from the listing, excluding those under a folder that could not be listed."""
    missing = null_safe_join(
        active_files.select(*_PATH_KEY),
        listing.select(*_PATH_KEY),
        _PATH_KEY,
        "left_anti",
    )
    ancestors_sql = "transform(split(file_path, '/'), (name, depth) -> substring_index(file_path, '/', depth) || '/')"
    failed_folders = listing.filter(F.col("file_path").endswith("/")).selectExpr(
        "file_path AS folder"
    )
    inaccessible = null_safe_join(
        missing.withColumn("folder", F.explode(F.expr(ancestors_sql))),
        failed_folders,
        ["folder"],
        "left_semi",
    )
    return null_safe_join(
        missing, inaccessible.select(*_PATH_KEY), _PATH_KEY, "left_anti"
    )


def _build_ledger_entries(
    ledger: DataFrame, changed_files: DataFrame, file_results: DataFrame
) -> DataFrame:
    """Build ledger entries for the changed files and for any files that gained or lost keys as a result."""
    totals = union_tables([file_results, changed_files.select(*_PATH_KEY)]).groupBy(
        *_PATH_KEY
    )
    totals = totals.agg(
        F.max("problem").alias("problem"),
        *(F.expr(f"nvl(sum({name}), 0) {name}") for name in _COUNT_COLUMNS),
    )
    entries, ledger = prefilter_by_batch(totals, ledger, _PATH_KEY)
    for name, states in (("now", changed_files), ("was", ledger)):
        entries = null_safe_join(
            entries,
            states.select(*_PATH_KEY, F.struct("*").alias(name)),
            _PATH_KEY,
            "left",
        )

    read_status = (
        F.when(F.isnotnull("problem"), UNREADABLE)
        .when(F.isnotnull("now.digest"), LOADED)
        .otherwise(IGNORED)
    )
    new_values = {name: F.col(f"now.{name}") for name in _FILE_STATE_SCHEMA} | {
        "status": F.coalesce("now.status", read_status)
    }
    columns = {
        name: F.when(F.isnull("now"), F.col(f"was.{name}")).otherwise(
            new_values.get(name, F.col(name))
        )
        for name in _LEDGER_SCHEMA
    }
    stored_counts = {
        name: F.expr(f"nvl(was.{name}, 0) + {name}")
        for name in (target.stored_count for target in _SYNC_TARGETS)
    }
    return entries.withColumns(columns | stored_counts).select(*_LEDGER_SCHEMA)

"""Load and update the warehouse's keyed ``stations`` and ``measurements`` tables.

Each job updates its tables in a single commit, which also includes its reports and a ``load_summary``.
A job that changes no data writes nothing. The reports are returned in either case.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession

from saltwedge import schemas
from saltwedge.jobs.decoded_workbooks import open_surveys
from saltwedge.jobs.publishing import side_by_side, write_tables
from saltwedge.jobs.upsert import UpsertResult, upsert
from saltwedge.operators import changes, harmonise
from saltwedge.operators.changes import LOAD_ROW_KEY, DuplicatePolicy
from saltwedge.operators.frames import (
    conform_to_schema,
    decode_values,
    extra_numbers,
    numeric_extra_columns,
)
from saltwedge.operators.grids import sheet_keys
from saltwedge.operators.harmonise import MASTER, STATION
from saltwedge.operators.reconcile import WAREHOUSE_COLUMNS, backfill_measurements
from saltwedge.schemas import EXTRA_COLUMNS, EXTRA_NUMBERS, MEASUREMENT_KEY, STATION_KEY
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import JoinBatch, null_safe_join
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.folders import scan_workbooks
from saltwedge.sources.tables import create_small_dataframe, table_path
from saltwedge.storage.scratch import materialise, materialise_with_counts
from saltwedge.storage.store import Store

STATIONS = "stations"
MEASUREMENTS = "measurements"
# Records the ``load_id`` and ``row_no`` that last supplied each measurement key.
MEASUREMENT_LINEAGE = "measurement_senders"
TABLE_KEYS = {STATIONS: STATION_KEY, MEASUREMENTS: MEASUREMENT_KEY}


@dataclass(frozen=True)
class LoadResult:
    """A job's upsert results by table name and its reports by report name."""

    upserts: Mapping[str, UpsertResult]
    reports: Mapping[str, DataFrame]


def clone_warehouse(
    spark: SparkSession, data_dir: str, location: str, *names: str
) -> Store:
    """Initialise a store from existing Parquet tables. Jobs on the store never modify the source tables."""
    with Store(spark, location).transaction() as store:
        for name in names or TABLE_KEYS:
            store.clone(name, table_path(data_dir, name), TABLE_KEYS[name])
    return store


def load_folder(
    spark: SparkSession,
    root: str,
    location: str,
    aliases: DataFrame | None = None,
    on_duplicate: DuplicatePolicy = "first",
) -> LoadResult:
    """Scan ``root`` recursively for workbooks and load them with ``load_workbooks``."""
    aliases = default_aliases(spark) if aliases is None else aliases
    return load_workbooks(
        scan_workbooks(spark, root), aliases, Store(spark, location), on_duplicate
    )


def load_workbooks(
    files: DataFrame,
    aliases: DataFrame,
    store: Store,
    on_duplicate: DuplicatePolicy = "first",
) -> LoadResult:
    """Create or update both tables from survey workbooks.

    Rows are deduplicated by key, keeping the first by path, sheet and row. With ``on_duplicate='error'``, a
    duplicate measurement key fails the job instead. Duplicate stations are expected, since many workbooks list
    the same ones. The reports are ``unreadable_workbooks``, ``unmapped_headers`` and ``duplicate_rows``.

    If an alias targets a column outside the fixed schema, a new table gets that column with the alias's type. No
    column is added to an existing table; those values go into ``extra_columns`` along with those of unmapped headers.

    Only workbooks whose contents are not already cached in the store are decoded; see ``jobs.decoded_workbooks``.
    """
    surveys = open_surveys(files, store)
    sheets = surveys.sheets.drop("digest")
    headers = materialise(harmonise.header_cells(sheets, aliases))
    order_by = [*sheet_keys(sheets), "row_no"]
    supplied = harmonise.supplied_columns(headers)
    sample_columns = storable_columns(store, MEASUREMENTS, supplied[MASTER])
    samples, counts = materialise_with_counts(
        harmonise.master_rows(sheets, headers, sample_columns)
    )
    station_rows = harmonise.station_rows(
        sheets, headers, storable_columns(store, STATIONS, supplied[STATION])
    )
    duplicates = changes.find_duplicates(
        samples.select(*order_by, *MEASUREMENT_KEY), MEASUREMENT_KEY, order_by
    )
    changes.enforce_duplicate_policy(duplicates, on_duplicate)
    report_writer = _ReportWriter(
        store,
        partial(surveys.remember, store),
        unreadable_workbooks=surveys.unreadable,
        unmapped_headers=harmonise.audit_headers(headers),
        duplicate_rows=duplicates,
    )

    def load_table(name: str, rows: DataFrame, role: str, **options) -> UpsertResult:
        incoming = first_per_key(rows, TABLE_KEYS[name], order_by).drop(*order_by)
        columns = [*supplied[role], *harmonise.ALWAYS_SUPPLIED]
        derived = derived_columns(store, name, rows)
        return upsert(
            store, name, incoming, TABLE_KEYS[name], columns, derived, **options
        )

    with store.transaction():
        stations, measurements = side_by_side(
            store.spark,
            lambda: load_table(STATIONS, station_rows, STATION),
            lambda: load_table(
                MEASUREMENTS,
                samples,
                MASTER,
                alongside=[report_writer.write],
                expected_rows=counts["rows"],
            ),
        )
        return report_writer.finish({STATIONS: stations, MEASUREMENTS: measurements})


def storable_columns(
    store: Store, name: str, columns: Mapping[str, str]
) -> dict[str, str]:
    """Filter a column-to-type mapping to the columns in the table's schema. Keep all of them for a new table."""
    table_columns = store.schema(name).names if name in store else columns
    return {
        column: data_type
        for column, data_type in columns.items()
        if column in table_columns
    }


def derived_columns(store: Store, name: str, rows: DataFrame) -> dict[str, Column]:
    """Return the derived columns for an ``upsert`` of these harmonised rows: ``extra_numbers`` for measurements."""
    schema = store.schema(name) if name in store else rows.schema
    if name != MEASUREMENTS or EXTRA_COLUMNS not in schema.names:
        return {}
    numbers = extra_numbers(rows, numeric_extra_columns(schema))
    return {} if numbers is None else {EXTRA_NUMBERS: numbers}


def upsert_stations(sheets: DataFrame, aliases: DataFrame, store: Store) -> LoadResult:
    """Upsert ``stations`` from the station sheets of a grid, keeping each station's first row."""
    headers = materialise(
        harmonise.header_cells(sheets.filter(harmonise.has_role(STATION)), aliases)
    )
    order_by = [*sheet_keys(sheets), "row_no"]
    incoming = first_per_key(
        harmonise.station_rows(sheets, headers), STATION_KEY, order_by
    ).drop(*order_by)
    columns = [
        *harmonise.supplied_columns(headers)[STATION],
        *harmonise.ALWAYS_SUPPLIED,
    ]
    with store.transaction():
        return _ReportWriter(store).finish(
            {STATIONS: upsert(store, STATIONS, incoming, STATION_KEY, columns)}
        )


def upsert_measurements(
    loads: DataFrame, store: Store, on_duplicate: DuplicatePolicy = "first"
) -> LoadResult:
    """Apply a backlog of ``measurement_loads`` in one pass, keeping the latest load for each key.

    The ``duplicate_rows`` report lists rows with duplicate keys within a load. If the backlog changes no
    values, nothing is written, not even to ``measurement_senders``.
    """
    duplicates = changes.find_duplicate_load_keys(loads)
    changes.enforce_duplicate_policy(duplicates, on_duplicate)
    report_writer = _ReportWriter(store, duplicate_rows=duplicates)
    with store.transaction():
        return report_writer.finish(
            {
                MEASUREMENTS: apply_loads(
                    loads, store, report_writer.write, note_unchanged=False
                )
            }
        )


def apply_loads(
    loads: DataFrame, store: Store, *alongside: Callable, note_unchanged: bool = True
) -> UpsertResult:
    """Merge loads into ``measurements`` within the open transaction. Used by both batch and streaming jobs.

    The narrow lineage table ``measurement_senders`` records the latest load for each key, so a late-arriving older
    load never overwrites a newer one. With ``note_unchanged``, lineage is recorded even if no measurement changes.
    """
    latest_rows = conform_to_schema(
        changes.get_latest_rows(loads),
        schemas.MEASUREMENTS | dict.fromkeys(LOAD_ROW_KEY, "bigint"),
    )
    batch = JoinBatch.of(latest_rows, MEASUREMENT_KEY)
    unrecorded = batch.rows
    if MEASUREMENT_LINEAGE in store:
        batch = JoinBatch.of(
            changes.drop_superseded(
                batch, store.read(MEASUREMENT_LINEAGE, for_keys_of=batch.rows)
            ),
            MEASUREMENT_KEY,
        )
        unrecorded = batch.rows.filter("NOT is_noted")
    lineage = replace(batch, rows=unrecorded.select(*MEASUREMENT_KEY, *LOAD_ROW_KEY))
    write_lineage = partial(store.put, MEASUREMENT_LINEAGE, lineage, MEASUREMENT_KEY)

    incoming = replace(batch, rows=batch.rows.select(*schemas.MEASUREMENTS))
    supplied_columns = schemas.MEASUREMENTS.keys() & loads.columns
    result = upsert(
        store,
        MEASUREMENTS,
        incoming,
        MEASUREMENT_KEY,
        supplied_columns,
        alongside=[write_lineage, *alongside],
    )
    if note_unchanged and not result.wrote:
        write_lineage()
    return result


def read_measurements_with_lineage(store: Store) -> DataFrame:
    """Return the measurements with the ``load_id`` that last supplied each one, or null if there is none."""
    measurements = decode_values(store.read(MEASUREMENTS), MEASUREMENT_KEY)
    if MEASUREMENT_LINEAGE not in store:
        return measurements.selectExpr("*", "bigint(NULL) AS load_id")
    return null_safe_join(
        measurements,
        store.read(MEASUREMENT_LINEAGE).drop("row_no"),
        MEASUREMENT_KEY,
        "left",
    )


def backfill_from_lab(results: DataFrame, store: Store) -> LoadResult:
    """Backfill missing carbon and nitrogen values from ``sample_results``. The report is ``filled_rows``."""
    filled = materialise(backfill_measurements(store.read(MEASUREMENTS), results))
    with store.transaction():
        upsert_result = upsert(
            store,
            MEASUREMENTS,
            filled,
            MEASUREMENT_KEY,
            list(WAREHOUSE_COLUMNS.values()),
        )
        return _ReportWriter(store, filled_rows=filled).finish(
            {MEASUREMENTS: upsert_result}
        )


class _ReportWriter:
    """Writes a job's reports and runs any extra writes. ``write`` is memoised, so repeated calls are no-ops."""

    def __init__(self, store: Store, *extra_writes: Callable, **tables: DataFrame):
        self._store, self._tables = store, tables
        self.write = cache(
            partial(
                side_by_side,
                store.spark,
                partial(write_tables, store, tables),
                *extra_writes
            )
        )

    def finish(self, upserts: Mapping[str, UpsertResult]) -> LoadResult:
        counts = [
            (name, result.inserted, result.updated, result.unchanged)
            for name, result in upserts.items()
        ]
        schema = "table_name string, inserted bigint, updated bigint, unchanged bigint"
        summary = create_small_dataframe(self._store.spark, counts, schema)
        if any(result.wrote for result in upserts.values()):
            side_by_side(
                self._store.spark,
                self.write,
                partial(self._store.replace, "load_summary", summary),
            )
        return LoadResult(upserts, self._tables | {"load_summary": summary})

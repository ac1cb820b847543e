"""Validate, preview and apply warehouse loads. Input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge import schemas
from saltwedge.jobs import locations, warehouse
from saltwedge.jobs.warehouse import MEASUREMENTS, STATIONS
from saltwedge.operators import changes, harmonise, unmapped
from saltwedge.plans.analyser import carbon_nitrogen_results
from saltwedge.sources.tables import read_table
from saltwedge.storage.scratch import scratch_folder
from saltwedge.storage.store import Store


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _read_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonise.header_cells(
        *_tables(spark, data_dir, "cruise_sheets", "header_aliases")
    )


def _clone_to_scratch(spark: SparkSession, data_dir: str, *names: str) -> Store:
    return warehouse.clone_warehouse(
        spark, data_dir, scratch_folder(spark, "warehouse"), *names
    )


def audit_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers that have no alias and where they occur."""
    return harmonise.audit_headers(_read_header_cells(spark, data_dir))


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five most likely target columns for each unmapped header, without applying them."""
    return harmonise.suggest_aliases(
        *_tables(spark, data_dir, "cruise_sheets", "header_aliases")
    )


def harmonise_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header to a column name and report name collisions."""
    return harmonise.harmonise_headers(_read_header_cells(spark, data_dir))


def harmonise_master_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all master sheets into one typed table with normalised keys."""
    master_df = harmonise.master_rows(
        read_table(spark, data_dir, "cruise_sheets"),
        _read_header_cells(spark, data_dir),
    )
    return master_df.drop(harmonise.EXTRA_COLUMNS)


def rejected_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable values in numeric columns that a load would discard, with their counts."""
    sheets = read_table(spark, data_dir, "cruise_sheets")
    return harmonise.find_invalid_numeric_cells(
        sheets, _read_header_cells(spark, data_dir)
    )


def duplicate_measurement_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with duplicate keys within a load, so that a user can choose to keep the first or abort."""
    return changes.find_duplicate_load_keys(
        read_table(spark, data_dir, "measurement_loads")
    )


def detect_measurement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each load's inserts, updates and changed columns."""
    return changes.detect_changes(
        *_tables(spark, data_dir, "measurement_loads", MEASUREMENTS)
    )


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the upsert outcomes that applying the loads sequentially would produce."""
    return changes.count_load_outcomes(
        *_tables(spark, data_dir, "measurement_loads", MEASUREMENTS)
    )


def upsert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into a copy of the measurements and return the updated table."""
    loads = read_table(spark, data_dir, "measurement_loads")
    return (
        warehouse.upsert_measurements(
            loads, _clone_to_scratch(spark, data_dir, MEASUREMENTS)
        )
        .upserts[MEASUREMENTS]
        .table
    )


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all station sheets into a copy of the stations and return it with each row's outcome."""
    sheets, aliases = _tables(spark, data_dir, "cruise_sheets", "header_aliases")
    load_result = warehouse.upsert_stations(
        sheets, aliases, _clone_to_scratch(spark, data_dir, STATIONS)
    )
    return load_result.upserts[STATIONS].table_with_outcomes()


def place_stations_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stations from the raw field logs and return the source of each station's position."""
    logs = read_table(spark, data_dir, "export_files").filter("dataset = 'STATIONS'")
    return locations.place_stations_from_logs(
        logs, _clone_to_scratch(spark, data_dir, STATIONS)
    ).rows


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the survey workbooks, and return its measurements."""
    store = Store(spark, scratch_folder(spark, "warehouse"))
    load_result = warehouse.load_workbooks(
        *_tables(spark, data_dir, "workbooks", "header_aliases"), store
    )
    return load_result.upserts[MEASUREMENTS].table.select(*schemas.MEASUREMENTS)


def explore_unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and profile its unmapped columns with per-station summaries, ranks and trend tests."""
    store = Store(spark, scratch_folder(spark, "warehouse"))
    warehouse.load_workbooks(
        *_tables(spark, data_dir, "workbooks", "header_aliases"), store
    )
    return unmapped.profile_unmapped_columns(store.read(MEASUREMENTS))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into a copy of the warehouse and return its measurements with their upsert outcomes."""
    files, aliases = _tables(spark, data_dir, "workbooks", "header_aliases")
    load_result = warehouse.load_workbooks(
        files, aliases, _clone_to_scratch(spark, data_dir)
    )
    return load_result.upserts[MEASUREMENTS].table_with_outcomes()


def backfill_warehouse_from_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the measurements from trusted lab results and return the backfilled rows."""
    lab_results = carbon_nitrogen_results(spark, data_dir)
    return warehouse.backfill_from_lab(
        lab_results, _clone_to_scratch(spark, data_dir, MEASUREMENTS)
    ).reports["filled_rows"]

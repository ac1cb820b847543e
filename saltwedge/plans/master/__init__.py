"""Queries that reconcile the manually maintained master sheet with analyser results, from tables or raw files."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge.jobs import master_sheet
from saltwedge.jobs.publishing import publish
from saltwedge.operators import reconcile
from saltwedge.plans.analyser import carbon_nitrogen_results
from saltwedge.sources.master_sheet import SHEET_HEADERS, read_master_sheets
from saltwedge.sources.tables import read_table
from saltwedge.storage.scratch import materialise, scratch_folder


def _get_usable_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.filter_usable_results(carbon_nitrogen_results(spark, data_dir))


def _read_sample_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_master")


def align_analytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sample's DOC and TN results."""
    return reconcile.pair_analytes(materialise(_get_usable_results(spark, data_dir)))


def reconcile_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the master sheet with missing values backfilled from the results."""
    results = carbon_nitrogen_results(spark, data_dir)
    output_dir = scratch_folder(spark, "master")
    return master_sheet.reconcile_master(
        results, _read_sample_master(spark, data_dir), output_dir
    ).read("filled_master")


def read_master_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of all master workbooks into one typed table, and report rejected workbooks."""
    entries, rejected = read_master_sheets(
        read_table(spark, data_dir, "master_workbooks")
    )
    publish(scratch_folder(spark, "rejected-files"), rejected_workbooks=rejected)
    return entries.selectExpr(
        "file_path", "entry_no AS row_no", *SHEET_HEADERS.values()
    )


def reconcile_master_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sheets of all master workbooks with missing values backfilled from the raw exports."""
    exports = read_table(spark, data_dir, "export_files").filter("dataset = 'TNDOC'")
    workbooks = read_table(spark, data_dir, "master_workbooks")
    backfilled = master_sheet.reconcile_files(
        exports, workbooks, scratch_folder(spark, "master")
    ).read("filled_master")
    result_cols = ["sample_id", "tn", "doc", "tn_filled", "doc_filled"]
    return backfilled.selectExpr(
        "file_path",
        "entry_no AS row_no",
        *result_cols,
        "station_id",
        "sample_date",
        "notes"
    )


def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the master sheet's existing values, backfill candidates and values after backfilling."""
    return reconcile.backfill_counts(
        _read_sample_master(spark, data_dir), _get_usable_results(spark, data_dir)
    )


def master_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master sheet values that conflict with the results. Reconciliation would silently keep them."""
    return reconcile.find_master_discrepancies(
        _read_sample_master(spark, data_dir), _get_usable_results(spark, data_dir)
    )


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results with no master sheet entry, and missing master sheet values with no matching result."""
    return reconcile.find_unmatched_samples(
        _read_sample_master(spark, data_dir), _get_usable_results(spark, data_dir)
    )

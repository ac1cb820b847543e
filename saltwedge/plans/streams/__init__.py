"""Streaming jobs that process all available input, then return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge.jobs.sync import read_ledger
from saltwedge.jobs.warehouse import (
    MEASUREMENTS,
    clone_warehouse,
    read_measurements_with_lineage,
)
from saltwedge.sources.tables import read_table, stream_table
from saltwedge.storage.scratch import scratch_folder
from saltwedge.storage.store import Store
from saltwedge.streaming import calibration, exports, measurements, workbooks


def stream_export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sample results from analyser exports as the files arrive."""
    output_dir = scratch_folder(spark, "export-results")
    exports.stream_export_results(
        stream_table(spark, data_dir, "export_files"), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(exports.SAMPLE_RESULTS)


def stream_master_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing values in the master sheet as exports arrive."""
    output_dir = scratch_folder(spark, "master-backfill")
    files = stream_table(spark, data_dir, "export_files")
    master = read_table(spark, data_dir, "sample_master")
    exports.stream_master_backfill(files, master, output_dir).awaitTermination()
    backfilled_master = exports.filled_master(Store(spark, output_dir))
    return backfilled_master.select(
        "entry_no", "sample_id", "tn", "doc", "tn_file", "doc_file"
    )


def stream_calibration_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each curve's calibration and high-check status as injections arrive."""
    output_dir = scratch_folder(spark, "calibration-monitor")
    injections = stream_table(spark, data_dir, "injections")
    calibration.stream_calibration_monitor(injections, output_dir).awaitTermination()
    return Store(spark, output_dir).read(calibration.CURVE_STATUS)


def stream_measurement_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming loads into a copy of the measurements and return it with per-row load lineage."""
    output_dir = scratch_folder(spark, "warehouse")
    clone_warehouse(spark, data_dir, output_dir, MEASUREMENTS)
    loads = stream_table(spark, data_dir, "measurement_loads")
    measurements.stream_measurement_upserts(loads, output_dir).awaitTermination()
    return read_measurements_with_lineage(Store(spark, output_dir))


def stream_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from survey workbooks as they arrive and return the ledger of per-file outcomes."""
    output_dir = scratch_folder(spark, "warehouse")
    files = stream_table(spark, data_dir, "workbooks")
    aliases = read_table(spark, data_dir, "header_aliases")
    workbooks.stream_warehouse_sync(files, aliases, output_dir).awaitTermination()
    return read_ledger(Store(spark, output_dir))


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate measurement keys as loads arrive."""
    output_dir = scratch_folder(spark, "duplicate-alerts")
    loads = stream_table(spark, data_dir, "measurement_loads")
    measurements.stream_duplicate_alerts(loads, output_dir).awaitTermination()
    return Store(spark, output_dir).read(measurements.DUPLICATE_ALERTS)


def stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly organic carbon statistics per station, with no cutoff for late-arriving data."""
    output_dir = scratch_folder(spark, "monthly-means")
    measurements.stream_monthly_means(
        stream_table(spark, data_dir, MEASUREMENTS), output_dir
    ).awaitTermination()
    return Store(spark, output_dir).read(measurements.MONTHLY_STATISTICS)

"""Queries and reports that process analyser runs in injection order, over ``injections``."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge.jobs import reports
from saltwedge.operators import runs
from saltwedge.sources.tables import read_injections, read_table
from saltwedge.storage.scratch import scratch_folder


def trim_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which injections are trimmed from the start of each run, and why."""
    return runs.trim_runs(read_table(spark, data_dir, "injections"))


def analyte_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run into contiguous single-analyte segments, to detect recalibrations and interleaving."""
    return runs.analyte_segments(read_table(spark, data_dir, "injections"))


def standard_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the replicates of each standard level."""
    return runs.standard_level_means(read_table(spark, data_dir, "injections"))


def level_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each run's calibration to level means and flag those that need manual adjustment."""
    return runs.level_calibration(read_table(spark, data_dir, "injections"))


def inverse_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the legacy regression of concentration on area, for comparison with historical reports."""
    return runs.inverse_calibration(read_table(spark, data_dir, "injections"))


def replicate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vial's consecutive injections into replicate blocks and measure their variability."""
    return runs.replicate_blocks(
        runs.summarise_runs(read_injections(spark, data_dir))
    ).drop("measured_at")


def qc_check_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series of low and high quality control checks for each run."""
    return runs.qc_check_series(runs.summarise_runs(read_injections(spark, data_dir)))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sample concentrations and measurement times per run and analyte."""
    store = reports.write_run_reports(
        read_injections(spark, data_dir), scratch_folder(spark, "run-reports")
    )
    return store.read("reports")


def legacy_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return run reports using the legacy rules."""
    output_dir = scratch_folder(spark, "legacy-run-reports")
    return reports.write_legacy_run_reports(
        read_injections(spark, data_dir), output_dir
    ).read("reports")

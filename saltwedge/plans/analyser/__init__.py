"""Calibration, drift and quality control queries for the carbon and nitrogen analyser, over ``injections``."""

from pyspark.sql import DataFrame, SparkSession

from saltwedge.figures import analyser as figures
from saltwedge.jobs import models
from saltwedge.operators import calibration, drift, quality, refit
from saltwedge.sources.tables import read_injections, read_table
from saltwedge.storage.scratch import scratch_folder


def carbon_nitrogen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's mean concentration per run and curve, with quality metrics."""
    return calibration.sample_results(read_table(spark, data_dir, "injections"))


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each curve's individual standard injections and flag poor fits."""
    return calibration.fit_curves(read_table(spark, data_dir, "injections"))


def calibration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each standard's fitted area and residual, to identify outliers in a curve."""
    return calibration.calibration_points(read_table(spark, data_dir, "injections"))


def recalculate_concentrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate concentrations from peak areas to account for excluded standards."""
    return calibration.recalculate_concentrations(
        read_table(spark, data_dir, "injections")
    )


def refit_flagged_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit flagged curves without their worst standards and report which standards were dropped."""
    return refit.refit_flagged_curves(read_table(spark, data_dir, "injections"))


def high_check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the analyser's drift rate during each run."""
    return drift.high_check_drift(read_injections(spark, data_dir))


def high_check_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high check with its position on its curve's time axis and fitted drift line."""
    return drift.high_check_points(read_injections(spark, data_dir))


def bracketing_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the previous and next high check for each sample injection, to identify samples affected by drift."""
    return drift.bracketing_checks(read_table(spark, data_dir, "injections"))


def calibration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sensitivity and failures per year and calibration file, to detect instrument ageing."""
    return quality.calibration_history(read_injections(spark, data_dir))


def borrow_earlier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most recent prior calibration to use as a fallback for each run without usable standards."""
    return quality.borrow_earlier_curve(read_injections(spark, data_dir))


def compare_calibration_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the fits to individual injections and to level means agree for each run."""
    return quality.compare_calibration_methods(
        read_table(spark, data_dir, "injections")
    )


def rerun_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples to rerun because none of their results has a good calibration."""
    return quality.rerun_worklist(carbon_nitrogen_results(spark, data_dir))


def check_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mislabelled quality controls, which would be missed as checks or reported as samples."""
    return quality.audit_check_labels(read_table(spark, data_dir, "injections"))


def find_copied_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate runs saved under different names, which would be counted more than once."""
    return quality.find_copied_runs(read_table(spark, data_dir, "injections"))


def predict_excluded_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each reviewed injection's exclusion probability and the model accuracy, and return the scores."""
    reviewed = read_table(spark, data_dir, "injections").filter("excluded IN (0, 1)")
    return models.write_injection_scores(
        reviewed, scratch_folder(spark, "scores")
    ).read("injection_scores")


def render_qa_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a calibration and drift figure for each run and curve, and list the output files."""
    return figures.render_qa_figures(
        read_injections(spark, data_dir), scratch_folder(spark, "qa-figures")
    )


def render_run_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a figure of standard levels, checks and samples for each run and analyte, and list the output files."""
    return figures.render_run_figures(
        read_injections(spark, data_dir), scratch_folder(spark, "run-figures")
    )

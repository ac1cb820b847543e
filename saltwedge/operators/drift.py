"""Analyser drift within a run, estimated from repeated high checks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.times import hours_between
from saltwedge.operators.calibration import (
    CURVE_KEY,
    is_high_check,
    is_sample,
    filter_valid_injections,
    percent_of_top_standard,
    filter_standards_and_check_candidates,
    top_standard,
)
from saltwedge.operators.lines import line_moments, predict_y, with_line_fit
from saltwedge.skew.windows import Windows, alias_columns, apply_group_windows


def high_check_drift(injections: DataFrame) -> DataFrame:
    """Return the maximum deviation and linear fit over elapsed hours for each curve that has high checks."""
    return fit_drift_lines(
        _apply_per_curve(
            filter_standards_and_check_candidates(filter_valid_injections(injections)),
            _checks_with_elapsed_hours,
        )
    )


def fit_drift_lines(checks: DataFrame) -> DataFrame:
    """Compute the ``high_check_drift`` result from the output of ``high_check_points``."""
    moments = checks.groupBy(*CURVE_KEY).agg(
        F.count("*").alias("checks"),
        F.max(percent_of_top_standard(F.expr("abs(top_standard - conc)"))).alias(
            "high_check_pct"
        ),
        F.count("elapsed_hours").alias("timed_checks"),
        *alias_columns(line_moments("elapsed_hours", "conc")),
    )
    line_fits = with_line_fit(moments, allow_flat=True).drop("r_squared")
    return line_fits.withColumnsRenamed(
        {"slope": "drift_per_hour", "intercept": "start_conc"}
    )


def high_check_points(injections: DataFrame) -> DataFrame:
    """Return every high check with its elapsed hours and its fitted value on the curve's drift line."""

    def with_moments(rows: DataFrame, curves: Windows) -> DataFrame:
        return curves.total(
            _checks_with_elapsed_hours(rows, curves),
            **line_moments("elapsed_hours", "conc"),
        )

    prefiltered = filter_standards_and_check_candidates(
        filter_valid_injections(injections)
    )
    return with_line_fit(
        _apply_per_curve(prefiltered, with_moments), allow_flat=True
    ).select(
        "raw_file",
        "row_no",
        "curve_id",
        "conc",
        "top_standard",
        "measured_at",
        "elapsed_hours",
        predict_y("elapsed_hours").alias("fitted_conc"),
    )


def bracketing_checks(injections: DataFrame) -> DataFrame:
    """Return every sample injection with the previous and next high check in its curve."""

    def with_bracketing_checks(rows: DataFrame, curves: Windows) -> DataFrame:
        deviation_pct = percent_of_top_standard(F.expr("conc - top_standard")).alias(
            "pct"
        )
        rows = rows.withColumn(
            "check", F.when(is_high_check(), F.struct("row_no", deviation_pct))
        )
        rows = curves.before(rows.filter("is_unknown"), before=F.col("check"))
        return curves.after(rows, after=F.col("check")).filter(
            is_sample() & F.isnull("check")
        )

    return _apply_per_curve(
        filter_valid_injections(injections.drop("measured_at")), with_bracketing_checks
    ).selectExpr(
        "raw_file",
        "row_no",
        "curve_id",
        "sample_name",
        "before.row_no AS before_row_no",
        "after.row_no AS after_row_no",
        "before.pct AS before_pct",
        "after.pct AS after_pct",
    )


def _apply_per_curve(
    valid_injections: DataFrame, transform: Callable[[DataFrame, Windows], DataFrame]
) -> DataFrame:
    """Add each curve's ``top_standard`` to its valid injections, then apply ``transform`` per curve."""
    required_cols = {
        *CURVE_KEY,
        "row_no",
        "sample_name",
        "sample_id",
        "conc",
        "measured_at",
        "is_standard",
        "is_unknown",
    }
    valid_injections = valid_injections.select(
        *(name for name in valid_injections.columns if name in required_cols)
    )
    return apply_group_windows(
        valid_injections,
        CURVE_KEY,
        lambda rows, curves: transform(
            curves.total(rows, top_standard=top_standard()), curves
        ),
    )


def _checks_with_elapsed_hours(rows: DataFrame, curves: Windows) -> DataFrame:
    """Return the high checks with hours elapsed since the first one, in run order, with a non-null timestamp."""
    first_time = F.expr("min_by(measured_at, IF(measured_at IS NULL, NULL, row_no))")
    checks = curves.total(rows.filter(is_high_check()), first_time=first_time)
    return checks.withColumn(
        "elapsed_hours", hours_between("first_time", "measured_at")
    )

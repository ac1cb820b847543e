"""Calibration curves and sample results for carbon and nitrogen analyser runs.

A *curve* is the set of rows in a run that share a calibration file. Its *standards* have known concentrations and
are used to regress peak area on concentration. Its *unknowns* are samples and quality checks. A *high check*
re-measures the top standard, so its deviation from that standard indicates analyser drift.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.labels import is_rinse
from saltwedge.operators.frames import decode_missing
from saltwedge.operators.lines import (
    MIN_R_SQUARED,
    fit_lines,
    is_poor_fit,
    solve_for_x,
    line_moments,
    predict_y,
    pooled_means,
    pooled_spreads,
    pooled_sums,
    with_line_fit,
)
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.windows import Windows, alias_columns, apply_group_windows

CURVE_KEY = ["raw_file", "curve_id"]

# Laboratory labels: sample names that identify a check, and names or IDs that identify a high check.
CHECK_NAMES = ["QC", "Q", "L", "H"]
HIGH_CHECK_LABELS = ["Spike", "H"]
# A high check at or below this concentration (mg/L) is treated as an empty vial.
EMPTY_VIAL_CONC = 1.5

OK = "ok"
FLAGGED = "flagged"
NO_CURVE = "No curve available"
ANALYTE_COLUMNS = {"NPOC": "conc_npoc", "TN": "conc_tn", "IC": "conc_ic"}

_FEW_TOP_STANDARDS = 1000


def drop_excluded(injections: DataFrame) -> DataFrame:
    """Drop injections that the operator excluded. Rows with a null flag are also dropped."""
    return injections.filter("excluded = 0")


def drop_rinses(injections: DataFrame) -> DataFrame:
    """Drop rinse water injections."""
    return injections.filter(~is_rinse("sample_name", "sample_id"))


def assign_curve(injections: DataFrame) -> DataFrame:
    """Add ``curve_id``, ``is_standard`` and ``is_unknown``, dropping rows without a calibration file.

    The analyser records the file in ``cal_curve`` for unknowns and in ``origin`` for standards.
    """
    curve_id = "coalesce(cal_curve, origin)"
    return (
        decode_missing(injections, ["conc", "area"])
        .selectExpr(
            "*",
            f"{curve_id} AS curve_id",
            f"origin <=> {curve_id} AND conc IS NOT NULL AND area IS NOT NULL AS is_standard",
            "cal_curve IS NOT NULL AS is_unknown",
        )
        .filter("curve_id IS NOT NULL")
    )


def filter_valid_injections(injections: DataFrame) -> DataFrame:
    """Return the injections used for curves and results: not excluded, not rinses, and assigned to a curve."""
    return assign_curve(drop_rinses(drop_excluded(injections)))


def select_standards(injections: DataFrame) -> DataFrame:
    """Return the valid standard injections with their curve key, ``row_no``, ``conc`` and ``area``."""
    standards = filter_valid_injections(injections).filter("is_standard")
    return standards.select("raw_file", "row_no", "curve_id", "conc", "area")


def is_sample() -> Column:
    """Return whether a valid injection is a named sample rather than a standard or a check."""
    return F.col("is_unknown") & ~F.col("sample_name").isin(CHECK_NAMES)


def top_standard() -> Column:
    """Return an aggregate expression for the highest concentration among a curve's standards."""
    return F.expr("max(IF(is_standard, conc, NULL))")


def is_high_check() -> Column:
    """Return whether a valid injection is a high check. Requires the curve's ``top_standard`` column."""
    return _is_filled_vial() & _is_named_as_high_check()


def filter_standards_and_check_candidates(valid_injections: DataFrame) -> DataFrame:
    """Filter valid injections to standards and rows that would be high checks for any curve's top standard.

    A laboratory uses few distinct top standards, so this drops nearly all samples before the shuffle by curve.
    If there are more than ``_FEW_TOP_STANDARDS``, all filled vials are kept.
    """
    top_standards = (
        valid_injections.filter("is_standard")
        .groupBy(*CURVE_KEY)
        .agg(top_standard().alias("top_standard"))
    )
    labels = [
        label
        for (label,) in top_standards.select(_top_standard_label())
        .dropna()
        .distinct()
        .take(_FEW_TOP_STANDARDS + 1)
    ]
    is_candidate = (
        F.col("sample_name").isin(labels)
        | F.col("sample_id").isin(labels)
        | (len(labels) > _FEW_TOP_STANDARDS)
    )
    return valid_injections.filter(
        F.col("is_standard")
        | _is_filled_vial() & (_has_high_check_label() | is_candidate)
    )


def percent_of_top_standard(deviation: Column) -> Column:
    """Express a deviation as a percentage of ``top_standard``, or null if ``top_standard`` is not positive."""
    top_conc = F.col("top_standard")
    return F.when(top_conc > 0, deviation * 100 / top_conc)


def _top_standard_label() -> Column:
    return F.expr("string(try_cast(top_standard AS bigint))")


def _is_filled_vial() -> Column:
    return F.expr(f"is_unknown AND (conc > {EMPTY_VIAL_CONC}D) <=> true")


def _has_high_check_label() -> Column:
    has_label = F.col("sample_name").isin(HIGH_CHECK_LABELS) | F.col("sample_id").isin(
        HIGH_CHECK_LABELS
    )
    return has_label.eqNullSafe(True)


def _is_named_as_high_check() -> Column:
    return _has_high_check_label() | _top_standard_label().isin(
        F.col("sample_name"), F.col("sample_id")
    ).eqNullSafe(True)


def curve_aggregates() -> dict[str, Column]:
    """Return the aggregates over a curve's valid injections that ``with_curve_status`` requires."""
    return {
        "standards": F.count_if("is_standard"),
        "top_standard": top_standard(),
        **line_moments("conc", "area", where="is_standard"),
    }


def with_curve_status(
    aggregated: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Derive each curve's linear fit and ``curve_status`` from its ``curve_aggregates``."""
    poor_fit = is_poor_fit("r_squared", min_r_squared)
    status = F.when(poor_fit.isNull(), NO_CURVE).when(poor_fit, FLAGGED).otherwise(OK)
    return with_line_fit(aggregated).withColumn("curve_status", status)


def fit_curves(
    injections: DataFrame, *aggregates: Column, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Return one row per curve with its analyte, status and linear fit over the individual standard injections."""
    valid_injections = filter_valid_injections(injections)
    # Aggregate the analyte separately: a single string aggregate would force a sort-based aggregation of all rows.
    analytes = (
        valid_injections.filter("analysis IS NOT NULL")
        .groupBy(*CURVE_KEY, "analysis")
        .agg(F.expr("min(row_no) AS row_no"))
        .groupBy(*CURVE_KEY)
        .agg(F.expr("min_by(analysis, row_no) AS analyte"))
    )
    aggregated = valid_injections.groupBy(*CURVE_KEY).agg(
        *alias_columns(curve_aggregates()), *aggregates
    )
    return analytes.join(
        with_curve_status(aggregated, min_r_squared), CURVE_KEY, "right"
    )


def calibration_points(
    injections: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Return the standards of every curve that has a linear fit, with their fitted areas and residuals."""
    points = select_standards(injections)
    line_fits = fit_lines(points, CURVE_KEY, "conc", "area").filter("slope IS NOT NULL")
    return null_safe_join(points, line_fits, CURVE_KEY).select(
        *points.columns,
        predict_y("conc").alias("fitted_area"),
        (F.col("area") - predict_y("conc")).alias("residual"),
        is_poor_fit("r_squared", min_r_squared).alias("flagged"),
    )


def numeric_check_labels() -> Column:
    """Return an array of a valid injection's name and ID, each null unless it could be a numeric high check label.

    The actual label is only known once all standards have been read. Pre-aggregating readings by candidate
    label lets checks be summarised without first computing the top standard or shuffling rows to join it.
    """
    numeric_labels = F.expr("""array(
            IF(sample_name RLIKE '^-?[0-9]+$', sample_name, NULL),
            IF(sample_id RLIKE '^-?[0-9]+$' AND NOT sample_id <=> sample_name, sample_id, NULL)
        )""")
    return F.when(_is_filled_vial() & ~_has_high_check_label(), numeric_labels)


def check_range_aggregates(prefix: str, condition: Column) -> dict[str, Column]:
    """Return count, min and max aggregates of concentration for the readings that match ``condition``."""
    conc = F.when(condition, F.col("conc"))
    return {
        f"{prefix}_checks": F.count(conc),
        f"{prefix}_low": F.min(conc),
        f"{prefix}_high": F.max(conc),
    }


def labelled_check_aggregates() -> dict[str, Column]:
    """Return ``check_range_aggregates`` for injections that are high checks regardless of the top standard."""
    return check_range_aggregates(
        "labelled", _is_filled_vial() & _has_high_check_label()
    )


def with_high_checks(curves: DataFrame, numbered_checks: DataFrame) -> DataFrame:
    """Add each curve's high check count (``checks``) and maximum deviation (``high_check_pct``).

    ``curves`` must include the ``labelled_check_aggregates``. ``numbered_checks`` must have one row per curve
    and ``check_number``, with ``check_range_aggregates`` prefixed ``numbered``.
    """
    joined = curves.withColumn("check_number", _top_standard_label()).join(
        numbered_checks, [*CURVE_KEY, "check_number"], "left"
    )
    bound_cols = ["labelled_low", "labelled_high", "numbered_low", "numbered_high"]
    max_deviation = F.greatest(
        *(F.expr(f"abs(top_standard - {bound})") for bound in bound_cols)
    )
    return joined.withColumns(
        {
            "checks": F.expr("labelled_checks + coalesce(numbered_checks, 0)"),
            "high_check_pct": percent_of_top_standard(max_deviation),
        }
    ).drop("check_number", "labelled_checks", "numbered_checks", *bound_cols)


def sample_results(
    injections: DataFrame, *passthrough_cols: str, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Return each sample's mean concentration per curve, with the curve's analyte and quality metrics.

    A sample's injections are pooled even if they are not consecutive. ``passthrough_cols`` are columns to keep
    in the result, such as ``dataset``, and must be constant within a file.

    The injections are scanned once and pre-aggregated by curve and label before any shuffle. The linear fit,
    the top standard and the high checks that depend on it are then derived from these partial aggregates.
    """
    quality_cols = ["r_squared", "curve_status", "high_check_pct"]

    def aggregate_samples(valid_injections: DataFrame, curves: Windows) -> DataFrame:
        sample_conc = F.when(is_sample(), F.col("conc"))
        vial_conc = F.when(_is_filled_vial(), F.col("conc"))
        partials = valid_injections.groupBy(
            *passthrough_cols, *CURVE_KEY, "sample_name", "sample_id", "analysis"
        ).agg(
            F.min("row_no").alias("row_no"),
            F.bool_or(is_sample()).alias("has_sample"),
            F.sum(sample_conc).alias("conc_sum"),
            F.count(sample_conc).alias("conc_count"),
            F.min(vial_conc).alias("lowest"),
            F.max(vial_conc).alias("highest"),
            *alias_columns(curve_aggregates()),
        )
        analyte = F.expr("min_by(analysis, IF(analysis IS NULL, NULL, row_no))")
        partials = curves.total(
            partials,
            analyte=analyte,
            top_standard=F.max("top_standard"),
            **pooled_sums("standards"),
        )
        max_deviation = F.expr(
            "greatest(abs(top_standard - lowest), abs(top_standard - highest))"
        )
        max_deviation_pct = F.max(
            F.when(_is_named_as_high_check(), percent_of_top_standard(max_deviation))
        )
        partials = curves.total(
            partials, high_check_pct=max_deviation_pct, **pooled_spreads("standards")
        )
        return (
            with_curve_status(
                partials.filter("has_sample").withColumns(pooled_means()), min_r_squared
            )
            .groupBy(
                *passthrough_cols, *CURVE_KEY, "sample_name", "analyte", *quality_cols
            )
            .agg(F.expr("try_divide(sum(conc_sum), sum(conc_count)) AS conc"))
        )

    results = apply_group_windows(
        filter_valid_injections(injections), CURVE_KEY, aggregate_samples
    )
    return results.select(
        *passthrough_cols, *CURVE_KEY, "sample_name", "analyte", "conc", *quality_cols
    )


def pivot_analytes(
    results: DataFrame, columns: Mapping[str, str] = ANALYTE_COLUMNS
) -> DataFrame:
    """Replace ``analyte`` and ``conc`` with one concentration column per analyte. Rows are not aggregated."""
    conc_cols = {
        name: F.when(F.col("analyte") == analyte, F.col("conc"))
        for analyte, name in columns.items()
    }
    other_cols = [name for name in results.columns if name != "analyte"]
    conc_index = other_cols.index("conc")
    return results.select(
        *other_cols[:conc_index],
        *alias_columns(conc_cols),
        *other_cols[conc_index + 1 :],
    )


def unpivot_analytes(
    wide_df: DataFrame, columns: Mapping[str, str] = ANALYTE_COLUMNS
) -> DataFrame:
    """Reverse ``pivot_analytes``, dropping rows with a null concentration."""
    id_cols = [name for name in wide_df.columns if name not in columns.values()]
    value_cols = [F.col(name).alias(analyte) for analyte, name in columns.items()]
    return wide_df.unpivot(id_cols, value_cols, "analyte", "conc").filter(
        "conc IS NOT NULL"
    )


def recalculate_concentrations(
    injections: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Recalculate sample concentrations from peak areas and the refitted line, and compare with reported values.

    Unlike the values the analyser reports, these account for standards that were excluded after the run.
    """
    samples = (
        filter_valid_injections(injections)
        .filter(is_sample() & F.isnotnull("conc") & F.isnotnull("area"))
        .groupBy(*CURVE_KEY, "sample_name")
        .agg(
            F.count("*").alias("replicates"),
            F.avg("conc").alias("reported_conc"),
            F.avg("area").alias("mean_area"),
        )
    )
    curves = (
        select_standards(injections)
        .groupBy(*CURVE_KEY)
        .agg(*alias_columns(line_moments("conc", "area")))
    )
    recalculated = solve_for_x("mean_area")
    return null_safe_join(
        samples,
        with_curve_status(curves, min_r_squared).filter("slope != 0"),
        CURVE_KEY,
    ).select(
        *CURVE_KEY,
        "sample_name",
        "replicates",
        "reported_conc",
        recalculated.alias("recalculated_conc"),
        (recalculated - F.col("reported_conc")).alias("difference"),
        "curve_status",
    )

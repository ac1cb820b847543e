"""Process analyser runs in injection order: trimming, replicate blocks, standard levels and reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.labels import (
    is_check_label,
    is_numeric_label,
    legacy_run_name,
    run_name,
    sample_label,
)
from saltwedge.operators.calibration import drop_excluded
from saltwedge.operators.frames import decode_missing
from saltwedge.operators.lines import MIN_R_SQUARED, fit_lines, is_poor_fit
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.windows import Windows, apply_group_windows
from saltwedge.storage.scratch import materialise

RUN_ANALYTE_KEY = ["raw_file", "analyte"]

# Differences between level means below this tolerance are rounding error.
_LEVEL_TOLERANCE = 1e-9
_TRIM_COLUMNS = ["raw_file", "row_no", "sample_type", "analyte", "spl_no"]
_SUMMARY_COLUMNS = ["sample_name", "sample_id", "conc", "area", "measured_at"]


def trim_runs(injections: DataFrame) -> DataFrame:
    """Return each injection's ``cut_reason``: why it is trimmed from the start of its run, or null if kept.

    ``leading_unknown``: rinses and blanks before the first standard. ``orphan_standard``: leading standards
    for a different analyte from the one that follows. ``failed_standard``: a series of standards that was
    aborted and restarted from a lower level.
    """
    rows = decode_missing(injections.select(*_TRIM_COLUMNS), ["spl_no"])
    return apply_group_windows(rows, ["raw_file"], _with_cut_reason).select(
        "raw_file", "row_no", "cut_reason"
    )


def _with_cut_reason(rows: DataFrame, runs: Windows) -> DataFrame:
    """Add ``cut_reason``, detecting trim boundaries by comparing each row with the previous one."""
    annotated = runs.before(rows, previous=F.struct("sample_type", "analyte", "spl_no"))
    follows_standard = "previous.sample_type = 'Standard'"
    annotated = runs.total(
        annotated,
        opening=_first_row_no("NOT sample_type <=> 'Unknown'"),
        first_standard=_first_row_no("sample_type = 'Standard'"),
        standards_end=_first_row_no(
            f"{follows_standard} AND NOT sample_type <=> 'Standard'"
        ),
        analyte_change=_first_row_no(
            f"{follows_standard} AND NOT analyte <=> previous.analyte"
        ),
    )

    def follows_leading_standard(row_no: str) -> str:
        return f"opening = first_standard AND ({row_no} <= standards_end OR standards_end IS NULL)"

    is_restart = f"""{follows_leading_standard("row_no")} AND {follows_standard}
        AND sample_type = 'Standard' AND spl_no < previous.spl_no"""
    annotated = runs.total(
        annotated, last_restart=F.expr(f"max(IF({is_restart}, row_no, NULL))")
    )
    return annotated.selectExpr(
        *rows.columns,
        f"""CASE
            WHEN opening IS NULL OR row_no < opening THEN 'leading_unknown'
            WHEN row_no < analyte_change AND {follows_leading_standard("analyte_change")}
                THEN 'orphan_standard'
            WHEN row_no < last_restart THEN 'failed_standard'
        END AS cut_reason""",
    )


def _first_row_no(condition: str) -> Column:
    return F.expr(f"min(IF({condition}, row_no, NULL))")


def _apply_per_trimmed_run(
    injections: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame, Windows], DataFrame],
    keep_excluded: bool = False,
) -> DataFrame:
    """Apply ``transform`` to each trimmed run. Excluded rows affect trimming, so they are only dropped after it."""

    def trim_and_transform(rows: DataFrame, runs: Windows) -> DataFrame:
        trimmed = (
            _with_cut_reason(rows, runs).filter("cut_reason IS NULL").drop("cut_reason")
        )
        return transform(trimmed if keep_excluded else drop_excluded(trimmed), runs)

    rows = decode_missing(injections, ["spl_no", "conc", "area"]).select(
        *_TRIM_COLUMNS, "excluded", *columns
    )
    return apply_group_windows(rows, ["raw_file"], trim_and_transform)


def _assign_segment_ids(
    rows: DataFrame, windows: Windows, id_column: str, value_column: str
) -> DataFrame:
    """Assign a sequential ID to each segment of consecutive rows with the same ``value_column``."""
    rows = windows.before(rows, previous=F.struct(value_column))
    numbered = windows.running_count(
        rows, id_column, ~F.col("previous").eqNullSafe(F.struct(value_column))
    )
    return numbered.withColumn(id_column, F.col(id_column).cast("int")).drop("previous")


def analyte_segments(injections: DataFrame) -> DataFrame:
    """Split each trimmed run wherever its analyte changes."""

    def build_segments(rows: DataFrame, runs: Windows) -> DataFrame:
        segments = (
            _assign_segment_ids(rows, runs, "segment_no", "analyte")
            .groupBy("raw_file", "segment_no", "analyte")
            .agg(
                F.min("row_no").alias("first_row_no"),
                F.max("row_no").alias("last_row_no"),
                F.count("*").alias("row_count"),
            )
        )
        return runs.total(segments, segments=F.max("segment_no"))

    return _apply_per_trimmed_run(injections, [], build_segments)


def standard_level_means(
    injections: DataFrame, keep_excluded: bool = False
) -> DataFrame:
    """Compute the mean concentration and area of each standard level in each trimmed run."""

    def aggregate_levels(rows: DataFrame, _: Windows) -> DataFrame:
        return (
            rows.filter(
                "sample_type = 'Standard' AND analyte IS NOT NULL AND spl_no IS NOT NULL"
            )
            .groupBy(*RUN_ANALYTE_KEY, "spl_no")
            .agg(
                F.count("*").alias("replicates"),
                F.avg("conc").alias("mean_conc"),
                F.avg("area").alias("mean_area"),
            )
        )

    return _apply_per_trimmed_run(
        injections, ["conc", "area"], aggregate_levels, keep_excluded
    )


def _fit_level_lines(
    levels: DataFrame, x: str, y: str, *aggregates: Column
) -> DataFrame:
    level_count = F.expr("count(mean_conc, mean_area) AS levels")
    return fit_lines(
        levels,
        RUN_ANALYTE_KEY,
        x,
        y,
        level_count,
        *aggregates,
        min_spread=_LEVEL_TOLERANCE,
    )


def _needs_adjustment(min_r_squared: float) -> Column:
    return is_poor_fit("r_squared", min_r_squared, inclusive=True).alias(
        "needs_adjustment"
    )


def fit_levels(levels: DataFrame, min_r_squared: float = MIN_R_SQUARED) -> DataFrame:
    """Compute ``level_calibration`` from the output of ``standard_level_means`` or ``summarise_runs``."""
    fits = _fit_level_lines(levels, "mean_conc", "mean_area").filter("levels > 0")
    return fits.select("*", _needs_adjustment(min_r_squared))


def level_calibration(
    injections: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Regress area on concentration over each trimmed run's level means, and flag poor fits."""
    return fit_levels(standard_level_means(injections), min_r_squared)


def _fit_inverse_lines(levels: DataFrame) -> DataFrame:
    fits = _fit_level_lines(levels, "mean_area", "mean_conc").filter("levels > 0")
    adj_r_squared = "IF(levels > 2, 1 - (1 - r_squared) * (levels - 1) / (levels - 2), NULL) AS adj_r_squared"
    return fits.selectExpr("*", adj_r_squared).drop("r_squared")


def inverse_calibration(injections: DataFrame) -> DataFrame:
    """Fit the legacy regression of concentration on area with adjusted R-squared, keeping excluded injections."""
    return _fit_inverse_lines(standard_level_means(injections, keep_excluded=True))


def summarise_runs(injections: DataFrame, keep_excluded: bool = False) -> DataFrame:
    """Trim and aggregate runs in a single shuffle, producing the summaries used by reports and figures.

    Each row represents a standard level (``spl_no``, ``mean_conc``, ``mean_area``), a block of consecutive
    unknowns with the same ``label`` (``block_no``, ``block_conc``), or the run's remaining rows. A block's
    concentration is null if any of its replicates has a null concentration.
    """

    def summarise(rows: DataFrame, runs: Windows) -> DataFrame:
        label = F.when(
            F.col("sample_type") == "Unknown", sample_label("sample_name", "sample_id")
        )
        rows = rows.filter("analyte IS NOT NULL").withColumns(
            {
                "label": label,
                "spl_no": F.expr("IF(sample_type = 'Standard', spl_no, NULL)"),
            }
        )
        windows = runs.within("analyte")
        is_check = is_check_label("label")
        starts_block = F.expr("label IS NOT NULL AND NOT label <=> previous_label")
        rows = windows.running_count(
            windows.before(rows, previous_label=F.col("label")),
            "block_no",
            starts_block,
        )
        rows = windows.running_count(rows, "check_no", starts_block & is_check)
        block_no = F.expr("IF(label IS NULL, NULL, int(block_no)) AS block_no")
        is_complete = "count(conc) = count(*)"
        return rows.groupBy(*RUN_ANALYTE_KEY, "spl_no", block_no, "label").agg(
            F.expr("min(row_no) AS first_row_no"),
            F.expr("count(*) AS replicates"),
            is_check.alias("is_check"),
            F.expr("int(max(check_no)) AS check_no"),
            F.expr(f"IF({is_complete}, avg(conc), NULL) AS block_conc"),
            F.expr(f"IF({is_complete}, stddev_samp(conc), NULL) AS std_conc"),
            F.expr("min_by(measured_at, row_no) AS measured_at"),
            F.expr("IF(spl_no IS NULL, NULL, avg(conc)) AS mean_conc"),
            F.expr("IF(spl_no IS NULL, NULL, avg(area)) AS mean_area"),
        )

    return _apply_per_trimmed_run(
        injections, _SUMMARY_COLUMNS, summarise, keep_excluded
    )


def replicate_blocks(summaries: DataFrame) -> DataFrame:
    """Return one row per vial from ``summarise_runs``, with the mean and standard deviation of its replicates."""
    columns = [
        "first_row_no",
        "replicates",
        "is_check",
        "block_conc AS mean_conc",
        "std_conc",
        "measured_at",
    ]
    return summaries.filter("label IS NOT NULL").selectExpr(
        *RUN_ANALYTE_KEY, "block_no", "label", *columns
    )


def qc_check_series(summaries: DataFrame) -> DataFrame:
    """Return the check blocks from ``summarise_runs``. Trays alternate low and high checks regardless of label."""
    series_expr = "IF(check_no % 2 = 1, 'low', 'high') AS series"
    columns = ["label", "measured_at", "block_conc AS mean_conc"]
    return summaries.filter("is_check").selectExpr(
        *RUN_ANALYTE_KEY, "check_no", series_expr, *columns
    )


def _report_rows(blocks: DataFrame, report_name: Column) -> DataFrame:
    return blocks.select(
        "raw_file",
        "first_row_no",
        "analyte",
        report_name.alias("run_name"),
        "label",
        "measured_at",
        F.col("mean_conc").alias("conc_mg_l"),
    )


def run_reports(summaries: DataFrame) -> DataFrame:
    """Return the label, time and concentration of each non-check block, with its report's ``run_name``."""
    return _report_rows(
        replicate_blocks(summaries).filter("NOT is_check"),
        run_name("analyte", "raw_file"),
    )


def legacy_run_reports(injections: DataFrame) -> DataFrame:
    """Build reports using the legacy rules: only numeric labels are samples, and excluded injections are kept."""
    summaries = materialise(summarise_runs(injections, keep_excluded=True))
    samples = replicate_blocks(summaries).filter(is_numeric_label("label"))
    fits = _fit_inverse_lines(summaries).select(*RUN_ANALYTE_KEY, "adj_r_squared")
    return null_safe_join(
        _report_rows(samples, legacy_run_name("analyte", "raw_file")),
        fits,
        RUN_ANALYTE_KEY,
        "left",
    )


def run_overview(
    summaries: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Return report size, check availability and fit quality per run and analyte in ``summarise_runs``."""
    fits = _fit_level_lines(
        summaries,
        "mean_conc",
        "mean_area",
        F.expr("count_if(label IS NOT NULL AND NOT is_check) AS sample_blocks"),
        F.bool_or("is_check").alias("drift_check_available"),
    )
    return fits.select(
        *RUN_ANALYTE_KEY,
        run_name("analyte", "raw_file").alias("run_name"),
        "sample_blocks",
        "drift_check_available",
        "r_squared",
        _needs_adjustment(min_r_squared),
    )

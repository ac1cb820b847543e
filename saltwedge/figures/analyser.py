"""QA figures for analyser runs, written to a ``QA_figs`` directory next to each run's export.

``root`` is the base directory for ``raw_file``. If it is omitted, ``raw_file`` must include a URI scheme.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.figures.canvas import figure_file_name, save_figures
from saltwedge.functions.labels import file_stem
from saltwedge.functions.times import hours_between
from saltwedge.operators import calibration, drift, runs
from saltwedge.operators.calibration import CURVE_KEY, FLAGGED, NO_CURVE
from saltwedge.operators.frames import union_tables
from saltwedge.operators.runs import RUN_ANALYTE_KEY
from saltwedge.skew.joins import null_safe_join
from saltwedge.storage.filesystem import qualify_path
from saltwedge.storage.scratch import materialise

FIGURE_FOLDER = "QA_figs"
_NO_DRIFT_CHECK_NOTE = "Drift check not available"


def render_qa_figures(injections: DataFrame, root: str | None = None) -> DataFrame:
    """Render one figure per run and analyte, with a calibration panel and a high-check drift panel per curve."""
    high_checks = materialise(drift.high_check_points(injections))
    curve_no = F.row_number().over(
        Window.partitionBy(*RUN_ANALYTE_KEY).orderBy("curve_id")
    )
    curves = materialise(
        calibration.fit_curves(injections)
        .join(drift.fit_drift_lines(high_checks), CURVE_KEY, "left")
        .withColumns(
            {
                "figure_path": _export_figure_path(
                    injections, root, "", *RUN_ANALYTE_KEY
                ),
                "curve_no": curve_no,
            }
        )
    )
    calibration_panels = curves.selectExpr(
        "*",
        "2 * curve_no AS panel",
        "concat_ws(' ', analyte, 'calibration:', substring_index(raw_file, '/', -1), curve_id) AS title",
        f"IF(slope IS NULL, '{NO_CURVE}', format_string('R² = %.4f, %s', r_squared, curve_status)) AS note",
        "'Standard concentration (mg/L)' AS x_label",
        "'Peak area' AS y_label",
        f"curve_status = '{FLAGGED}' AS alert",
    )
    drift_panels = curves.selectExpr(
        *RUN_ANALYTE_KEY,
        "figure_path",
        "2 * curve_no + 1 AS panel",
        "'High-check drift' AS title",
        f"""IF(checks IS NULL, '{_NO_DRIFT_CHECK_NOTE}', concat_ws(', ',
            checks || ' checks',
            'up to ' || format_number(high_check_pct, 1) || '% off the top standard',
            format_number(drift_per_hour, 4) || ' mg/L per hour')) AS note""",
        "'Elapsed hours' AS x_label",
        "'Concentration (mg/L)' AS y_label",
        "drift_per_hour AS slope",
        "start_conc AS intercept",
        "0 AS y_min",
        "top_standard * 1.2 AS y_max",
    )
    points = [
        calibration.select_standards(injections).selectExpr(
            *CURVE_KEY, "0 AS panel", "conc AS x", "area AS y"
        ),
        high_checks.selectExpr(
            *CURVE_KEY, "1 AS panel", "elapsed_hours AS x", "conc AS y"
        ),
    ]
    panel_points = null_safe_join(
        union_tables(points),
        curves.select(*CURVE_KEY, "analyte", "curve_no"),
        CURVE_KEY,
    )
    panel_points = panel_points.withColumn("panel", F.expr("2 * curve_no + panel"))
    return save_figures(
        union_tables([calibration_panels, drift_panels]), panel_points, RUN_ANALYTE_KEY
    )


def render_run_figures(injections: DataFrame, root: str | None = None) -> DataFrame:
    """Plot the level calibration, low and high checks, and sample time series for each trimmed run and analyte."""
    run_summaries = materialise(runs.summarise_runs(injections))
    blocks = runs.replicate_blocks(run_summaries)
    run_starts = blocks.groupBy(*RUN_ANALYTE_KEY).agg(
        F.min("measured_at").alias("started_at"),
        F.bool_or("is_check").alias("has_checks"),
    )
    run_analytes = run_starts.join(
        runs.fit_levels(run_summaries), RUN_ANALYTE_KEY, "full"
    )
    path = _export_figure_path(injections, root, "run", *RUN_ANALYTE_KEY)
    run_analytes = materialise(run_analytes.withColumn("figure_path", path))

    time_series_exprs = [
        *RUN_ANALYTE_KEY,
        "figure_path",
        "'Elapsed hours' AS x_label",
        "'Concentration (mg/L)' AS y_label",
    ]
    panels = [
        run_analytes.selectExpr(
            "*",
            "1 AS panel",
            "concat_ws(' ', analyte, 'standard levels:', substring_index(raw_file, '/', -1)) AS title",
            f"""IF(slope IS NULL, '{NO_CURVE}', format_string('R² = %.4f%s', r_squared,
                IF(needs_adjustment, ', needs manual adjustment', ''))) AS note""",
            "'Mean concentration (mg/L)' AS x_label",
            "'Mean peak area' AS y_label",
            "needs_adjustment AS alert",
        ),
        run_analytes.selectExpr(
            *time_series_exprs,
            "2 AS panel",
            "'Quality checks' AS title",
            f"IF(has_checks, NULL, '{_NO_DRIFT_CHECK_NOTE}') AS note",
            "array(('Low check', 0D), ('High check', 1D)) AS legend",
            "0 AS y_min",
        ),
        run_analytes.selectExpr(
            *time_series_exprs, "3 AS panel", "'Samples' AS title", "0 AS y_min"
        ),
    ]
    checks = runs.qc_check_series(run_summaries).selectExpr(
        "*", "2 AS panel", "double(series = 'high') AS shade"
    )
    time_series = union_tables(
        [checks, blocks.filter("NOT is_check").selectExpr("*", "3 AS panel")]
    )
    points = [
        run_summaries.selectExpr(
            *RUN_ANALYTE_KEY, "1 AS panel", "mean_conc AS x", "mean_area AS y"
        ),
        null_safe_join(time_series, run_analytes, RUN_ANALYTE_KEY).withColumns(
            {"x": hours_between("started_at", "measured_at"), "y": F.col("mean_conc")}
        ),
    ]
    return save_figures(union_tables(panels), union_tables(points), RUN_ANALYTE_KEY)


def _export_figure_path(
    injections: DataFrame, root: str | None, figure_type: str, *key_cols: str
) -> Column:
    folder = F.regexp_replace("raw_file", r"[^/]*\z", "")
    if root is not None:
        # Replace '..' segments in the data to prevent path traversal outside the root.
        safe_folder = F.replace(folder, F.lit("../"), F.lit("_/"))
        folder = F.concat(
            F.lit(qualify_path(injections.sparkSession, root) + "/"), safe_folder
        )
    display_name = F.trim(
        F.concat_ws(" ", file_stem("raw_file"), "analyte", F.lit(figure_type))
    )
    return F.concat(
        folder,
        F.lit(FIGURE_FOLDER + "/"),
        figure_file_name(display_name, *key_cols, F.lit(figure_type)),
    )

"""Run reports: timestamped sample concentrations for each run and analyte.

All reports share one table, bucketed and sorted by ``run_name``. This lets ``read_report`` scan a single bucket
and avoids the small files problem when there are millions of runs.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.jobs.publishing import side_by_side, write_tables
from saltwedge.operators import runs
from saltwedge.operators.lines import MIN_R_SQUARED
from saltwedge.sources.analyser import read_analyser_exports
from saltwedge.sources.folders import may_have_extension, scan_folder
from saltwedge.storage.csv_files import write_csv
from saltwedge.storage.scratch import materialise_with_counts
from saltwedge.storage.store import Store

_RUN_ORDER = ["run_name", "raw_file", "first_row_no"]
_REPORT_COLUMNS = ["label", "measured_at", "conc_mg_l"]


def write_run_reports(
    injections: DataFrame, location: str, min_r_squared: float = MIN_R_SQUARED
) -> Store:
    """Publish ``reports`` and ``manual_adjustment``, which lists the runs with a poor level calibration fit."""
    run_summaries, counts = materialise_with_counts(
        runs.summarise_runs(injections), blocks=F.isnotnull("label")
    )
    return _publish_reports(
        location,
        reports=runs.run_reports(run_summaries),
        expected_rows=counts["blocks"],
        manual_adjustment=runs.fit_levels(run_summaries, min_r_squared).filter(
            "needs_adjustment"
        ),
    )


def write_legacy_run_reports(injections: DataFrame, location: str) -> Store:
    """Publish ``reports`` using the legacy rules."""
    reports = runs.legacy_run_reports(injections)
    return _publish_reports(location, reports, expected_rows=reports.count())


def report_files(
    files: DataFrame,
    location: str,
    min_r_squared: float = MIN_R_SQUARED,
    legacy: bool = False,
) -> Store:
    """Publish ``reports``, ``run_overview`` and ``rejected_files`` for the ``.txt`` exports in ``files``.

    If ``legacy`` is set, the reports use the legacy rules. The overview always uses the current rules.
    """
    injections, rejected = read_analyser_exports(
        files.filter(may_have_extension("raw_file", ".txt"))
    )
    run_summaries, counts = materialise_with_counts(
        runs.summarise_runs(injections), blocks=F.isnotnull("label")
    )
    reports = (
        runs.legacy_run_reports(injections)
        if legacy
        else runs.run_reports(run_summaries)
    )
    return _publish_reports(
        location,
        reports=reports,
        expected_rows=counts["blocks"],
        run_overview=runs.run_overview(run_summaries, min_r_squared),
        rejected_files=rejected,
    )


def report_folder(
    spark: SparkSession,
    path: str,
    location: str,
    min_r_squared: float = MIN_R_SQUARED,
    legacy: bool = False,
) -> Store:
    """Run ``report_files`` on a folder of exports or a single export file."""
    return report_files(
        scan_folder(spark, path, "*.txt"), location, min_r_squared, legacy
    )


def read_report(store: Store, run_name: str) -> DataFrame:
    """Read one report's labels, timestamps and concentrations, in run order."""
    return (
        store.look_up("reports", "run_name", run_name)
        .orderBy(*_RUN_ORDER)
        .select(*_REPORT_COLUMNS)
    )


def export_reports(reports: DataFrame, folder: str) -> None:
    """Write reports as CSV to a new folder, partitioned by ``run_name``, for use in a spreadsheet."""
    write_csv(
        reports.orderBy(*_RUN_ORDER).select("run_name", *_REPORT_COLUMNS),
        folder,
        "run_name",
    )


def _publish_reports(
    location: str, reports: DataFrame, expected_rows: int, **extra_tables: DataFrame
) -> Store:
    with Store(reports.sparkSession, location).transaction() as store:
        write_reports = partial(
            store.replace,
            "reports",
            reports,
            bucket_by=["run_name"],
            sort_by=_RUN_ORDER,
            expected_rows=expected_rows,
        )
        side_by_side(
            store.spark, write_reports, partial(write_tables, store, extra_tables)
        )
    return store

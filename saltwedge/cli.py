"""Run the laboratory's jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from saltwedge.figures import analyser as analyser_figures
from saltwedge.figures import stations as station_figures
from saltwedge.jobs import (
    exploration,
    lab,
    locations,
    master_sheet,
    reports,
    sync,
    warehouse,
)
from saltwedge.jobs.publishing import publish
from saltwedge.operators.harmonise import suggest_aliases
from saltwedge.operators.lines import MIN_R_SQUARED
from saltwedge.operators.station_stats import AGGREGATES
from saltwedge.session import get_session
from saltwedge.sources.aliases import default_aliases
from saltwedge.sources.analyser import ANALYSER_DATASETS, read_analyser_folders
from saltwedge.sources.folders import scan_workbooks, watch_datasets
from saltwedge.sources.workbooks import read_workbooks
from saltwedge.storage.csv_files import write_csv
from saltwedge.storage.store import Store
from saltwedge.streaming.exports import stream_export_results
from saltwedge.streaming.workbooks import sync_folder

# Each command returns the DataFrames to preview, keyed by title.
OutputTables = Mapping[str, DataFrame]


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Clean the instrument folders below ROOT into one table per dataset."""
    routes = {
        name: (f"{args.root}/{name}", lab.STANDARD_PARSERS[name])
        for name in args.datasets
    }
    report = lab.ingest_lab_folders(spark, routes, args.out).read(lab.FILE_REPORT)
    return {"files that gave no rows": report.filter("NOT loaded")}


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Append the results of new analyser exports in the instrument folders below ROOT."""
    folders = {name: f"{args.root}/{name}" for name in args.datasets}
    files = watch_datasets(spark, folders, quiet_seconds=args.quiet_seconds)
    stream_export_results(files, args.out, args.interval).awaitTermination()
    return {}


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Write run reports for one text export or a folder of them."""
    store = reports.report_folder(
        spark, args.exports, args.out, args.min_r_squared, args.legacy
    )
    if args.csv:
        reports.export_reports(store.read("reports"), args.csv)
    flagged_runs = store.read("run_overview").filter(
        "NOT needs_adjustment <=> false OR NOT drift_check_available"
    )
    return {
        "runs to look at": flagged_runs,
        "rejected files": store.read("rejected_files"),
    }


def _run_figures(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Save quality figures beside one analyser export or a folder of them."""
    injections, _ = read_analyser_folders(spark, args.exports)
    return {
        "calibration and drift": analyser_figures.render_qa_figures(injections),
        "levels, checks and samples": analyser_figures.render_run_figures(injections),
    }


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Fill the gaps of a master WORKBOOK from the results that ingest wrote to LAB."""
    store = master_sheet.reconcile_workbook(spark, args.lab, args.workbook, args.out)
    return {"value counts": store.read("value_counts")}


def _run_reconcile_files(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Fill the gaps of one master workbook, or of all below WORKBOOKS, from a folder of analyser EXPORTS."""
    store = master_sheet.reconcile_folders(
        spark, args.exports, args.workbooks, args.out
    )
    return {
        name: store.read(name)
        for name in ("value_counts", "rejected_exports", "rejected_workbooks")
    }


def _run_records(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Turn a FOLDER of particulate exports or field logs into one table with a row per record."""
    store = lab.write_folder_records(
        spark, args.folder, lab.TABULATORS[args.dataset], args.out
    )
    return {"rejected files": store.read("rejected_files")}


def _run_load(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Create or update the WAREHOUSE from the survey workbooks below ROOT."""
    return warehouse.load_folder(
        spark, args.root, args.warehouse, _load_aliases(spark, args), args.on_duplicate
    ).reports


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Keep the WAREHOUSE current from the workbooks below ROOT, reading only those that are new or changed."""
    sync_folder(
        spark, args.root, args.warehouse, _load_aliases(spark, args), args.interval
    ).awaitTermination()
    return {
        "unreadable files": sync.read_ledger(Store(spark, args.warehouse)).filter(
            "problem IS NOT NULL"
        )
    }


def _run_suggest_aliases(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Suggest stored columns for the headers without an alias in the workbooks below ROOT."""
    suggestions = suggest_aliases(
        read_workbooks(scan_workbooks(spark, args.root)).rows,
        _load_aliases(spark, args),
    )
    published = publish(args.out, suggested_aliases=suggestions).read(
        "suggested_aliases"
    )
    return {
        "likeliest columns": published.filter("place = 1").orderBy(
            "cell_count", ascending=False
        )
    }


def _load_aliases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.csv(args.aliases, header=True)
        if args.aliases
        else default_aliases(spark)
    )


def _run_locate(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Match the results in all instrument folders below ROOT to their water samples in the WAREHOUSE."""
    folders = {name: f"{args.root}/{name}" for name in locations.RESULT_DATASETS}
    store = locations.locate_folder_results(spark, folders, args.warehouse, args.out)
    return {
        name: store.read(name)
        for name in (locations.LAB_RESULTS, locations.REJECTED_FILES)
    }


def _run_place_stations(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Add unlisted stations to the WAREHOUSE, and fill unusable positions, from a folder of field LOGS."""
    placements, unreadable_logs = locations.place_stations_from_folder(
        spark, args.logs, args.warehouse
    )
    return {
        "stations without a stored position": placements.filter("outcome != 'kept'"),
        "unreadable logs": unreadable_logs,
    }


def _run_map(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Map one aggregate of one variable by station."""
    tables = [
        Store(spark, args.warehouse).read(name)
        for name in (warehouse.MEASUREMENTS, warehouse.STATIONS)
    ]
    store = exploration.write_station_map(
        *tables, args.out, args.variable, args.aggregate
    )
    return {
        "most unusual stations": store.read("station_map").filter("is_extreme"),
        "range and frame": store.read("map_extent"),
        "figure": station_figures.render_station_map(
            *tables, f"{args.out}/figures", args.variable, args.aggregate
        ),
    }


def _run_trends(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Test one variable for seasonal trends and draw its seasons."""
    measurements = Store(spark, args.warehouse).read(warehouse.MEASUREMENTS)
    series_args = args.variable, args.station, args.pooled
    return {
        "trends": exploration.write_trends(measurements, args.out, *series_args).read(
            "trends"
        ),
        "figures": station_figures.render_seasonal_figures(
            measurements, f"{args.out}/figures", *series_args
        ),
    }


def _run_export(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Write a stored TABLE as CSV into a new folder."""
    write_csv(Store(spark, args.location).read(args.table), args.out)
    return {}


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> OutputTables:
    """Rewrite a stored TABLE as one folder of plain Parquet and print its path."""
    with Store(spark, args.location).transaction() as store:
        path = store.compact(args.table)
    print(path)
    return {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="saltwedge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, metavar=arg_name.upper())
        return subparser

    ingest_parser = add_command("ingest", _run_ingest, "root", "out")
    ingest_parser.add_argument(
        "--datasets",
        nargs="+",
        choices=lab.STANDARD_PARSERS,
        default=list(lab.STANDARD_PARSERS),
    )
    watch_parser = add_command("watch", _run_watch, "root", "out")
    watch_parser.add_argument(
        "--datasets", nargs="+", choices=ANALYSER_DATASETS, default=ANALYSER_DATASETS
    )
    watch_parser.add_argument(
        "--interval", help="keep watching, for example every '1 minute'"
    )
    watch_parser.add_argument(
        "--quiet-seconds",
        type=float,
        default=0,
        help="wait until a file is unchanged for so long",
    )
    reports_parser = add_command("run-reports", _run_reports, "exports", "out")
    reports_parser.add_argument(
        "--min-r-squared",
        type=float,
        default=MIN_R_SQUARED,
        help="flag fits that are no better",
    )
    reports_parser.add_argument(
        "--legacy",
        action="store_true",
        help="only numeric labels; excluded injections count",
    )
    reports_parser.add_argument(
        "--csv", help="also write each report as CSV below this new folder"
    )
    add_command("figures", _run_figures, "exports")
    add_command("reconcile", _run_reconcile, "lab", "workbook", "out")
    add_command("reconcile-files", _run_reconcile_files, "exports", "workbooks", "out")
    add_command("records", _run_records, "folder", "out").add_argument(
        "--dataset", choices=lab.TABULATORS, required=True
    )
    load_parser = add_command("load", _run_load, "root", "warehouse")
    load_parser.add_argument(
        "--on-duplicate", choices=["first", "error"], default="first"
    )
    sync_parser = add_command("sync", _run_sync, "root", "warehouse")
    sync_parser.add_argument(
        "--interval", help="keep watching, for example every '1 minute'"
    )
    for subparser in (
        load_parser,
        sync_parser,
        add_command("suggest-aliases", _run_suggest_aliases, "root", "out"),
    ):
        subparser.add_argument(
            "--aliases",
            help="CSV with the columns sheet_role, header_text, target_name, target_type",
        )
    add_command("locate", _run_locate, "root", "warehouse", "out")
    add_command("place-stations", _run_place_stations, "logs", "warehouse")
    map_parser = add_command("map", _run_map, "warehouse", "variable", "out")
    map_parser.add_argument("--aggregate", choices=AGGREGATES, default="mean")
    trends_parser = add_command("trends", _run_trends, "warehouse", "variable", "out")
    trends_parser.add_argument("--station", help="only this station")
    trends_parser.add_argument(
        "--pooled", action="store_true", help="all stations as one series"
    )
    add_command("export", _run_export, "location", "table", "out")
    add_command("compact", _run_compact, "location", "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print a preview of its output tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("saltwedge").setLevel(logging.INFO)
    try:
        output_tables = args.run(SparkSession.getActiveSession() or get_session(), args)
    except ValueError as error:
        parser.exit(1, f"{error}\n")
    for title, df in output_tables.items():
        print(title.replace("_", " ").capitalize())
        df.show(truncate=False)

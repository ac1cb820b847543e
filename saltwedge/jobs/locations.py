"""Jobs that match raw laboratory results to water samples and resolve station positions from field logs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.jobs.lab import (
    NO_PARSER_REASON,
    ExportParser,
    parse_analyser_runs,
    sheet_parser,
)
from saltwedge.jobs.publishing import publish, side_by_side, write_tables
from saltwedge.jobs.warehouse import MEASUREMENTS, STATIONS
from saltwedge.operators import lab_sheets
from saltwedge.operators.calibration import ANALYTE_COLUMNS
from saltwedge.operators.frames import CleaningResult, union_tables
from saltwedge.operators.lab_results import (
    unpivot_results,
    match_samples_to_measurements,
    mean_results,
)
from saltwedge.operators.positions import (
    resolve_station_positions,
    build_station_upserts,
)
from saltwedge.schemas import STATION_KEY
from saltwedge.sources.analyser import ANALYSER_DATASETS
from saltwedge.sources.exports import exports_to_grid, parse_exports
from saltwedge.sources.folders import scan_datasets, scan_folder
from saltwedge.sources.parsers import split_rejected_files
from saltwedge.storage.scratch import materialise_with_counts
from saltwedge.storage.store import Store

LAB_RESULTS = "lab_results"
REJECTED_FILES = "rejected_files"


@ExportParser
def _parse_analyser_results(opened: DataFrame) -> CleaningResult:
    samples, rejected = parse_analyser_runs.parse_opened(opened)
    return CleaningResult(
        unpivot_results(samples, "sample_name", ANALYTE_COLUMNS.values()), rejected
    )


@sheet_parser
def _parse_nutrient_results(grid: DataFrame) -> CleaningResult:
    samples, rejected = lab_sheets.clean_nutrients(grid)
    return CleaningResult(
        unpivot_results(samples, "sample_id", lab_sheets.NUTRIENTS.values()), rejected
    )


@sheet_parser
def _parse_carbon_nitrogen_results(grid: DataFrame) -> CleaningResult:
    records = lab_sheets.particulate_cn_records(grid)
    return CleaningResult(
        unpivot_results(records, "sample_label", ["carbon", "nitrogen"]),
        lab_sheets.empty_rejection_report(grid),
    )


@sheet_parser
def _parse_phosphorus_results(grid: DataFrame) -> CleaningResult:
    readings, rejected = lab_sheets.clean_particulate_p(grid)
    samples = lab_sheets.particulate_p_calibration(readings).withColumnRenamed(
        "conc", "pp"
    )
    return CleaningResult(unpivot_results(samples, "sample_label", ["pp"]), rejected)


_RESULT_PARSERS = {
    ANALYSER_DATASETS: _parse_analyser_results,
    ("NUT",): _parse_nutrient_results,
    ("PCN",): _parse_carbon_nitrogen_results,
    ("PP",): _parse_phosphorus_results,
}
RESULT_DATASETS = [dataset for datasets in _RESULT_PARSERS for dataset in datasets]


def locate_lab_results(
    files: DataFrame, measurements: DataFrame, stations: DataFrame, location: str
) -> Store:
    """Publish ``lab_results`` from an ``export_files`` table, matched using ``match_samples_to_measurements``.

    ``rejected_files`` lists each rejected file with its reason. Field logs contain no results and are skipped.
    """
    parsed_exports = parse_exports(
        files.filter(F.col("dataset").isin(RESULT_DATASETS)), "dataset"
    )
    routes = [
        (parser, F.col("dataset").isin(*datasets))
        for datasets, parser in _RESULT_PARSERS.items()
    ]
    parse_tasks = (
        partial(parser.parse_opened, parsed_exports.filter(predicate))
        for parser, predicate in routes
    )
    results, rejected = zip(*side_by_side(files.sparkSession, *parse_tasks))
    unsupported_files = files.filter(
        ~F.col("dataset").isin(*RESULT_DATASETS, "STATIONS")
    )
    tables = {
        LAB_RESULTS: match_samples_to_measurements(
            mean_results(union_tables(results)), measurements, stations
        ),
        REJECTED_FILES: union_tables(
            [
                *rejected,
                unsupported_files.select(
                    "raw_file", F.lit(NO_PARSER_REASON).alias("problem")
                ),
            ]
        ),
    }
    return publish(location, **tables)


def locate_folder_results(
    spark: SparkSession,
    folders: Mapping[str, str],
    warehouse_location: str,
    location: str,
) -> Store:
    """Run ``locate_lab_results`` on a dataset-to-path mapping of instrument folders. The warehouse is not modified."""
    warehouse = Store(spark, warehouse_location)
    return locate_lab_results(
        scan_datasets(spark, folders),
        warehouse.read(MEASUREMENTS),
        warehouse.read(STATIONS),
        location,
    )


def place_stations_from_logs(logs: DataFrame, store: Store) -> CleaningResult:
    """Insert stations found only in field logs and backfill unusable positions; see ``resolve_station_positions``.

    Returns every station's placement and the unreadable logs. If any station changes, both are written in the same
    transaction, as ``station_placements`` and ``unreadable_logs``; otherwise nothing is written.
    """
    grid, unreadable = split_rejected_files(exports_to_grid(parse_exports(logs)))
    stations = store.read(STATIONS)
    placements = resolve_station_positions(
        stations, lab_sheets.station_log_records(grid)
    )
    placements, counts = materialise_with_counts(
        placements, changed=F.isnotnull("log_file")
    )
    if counts["changed"]:
        with store.transaction():
            store.put(
                STATIONS, build_station_upserts(placements, stations), STATION_KEY
            )
            write_tables(
                store, {"station_placements": placements, "unreadable_logs": unreadable}
            )
    return CleaningResult(placements, unreadable)


def place_stations_from_folder(
    spark: SparkSession, folder: str, location: str
) -> CleaningResult:
    """Run ``place_stations_from_logs`` on a folder of logs, updating the warehouse at ``location``."""
    return place_stations_from_logs(scan_folder(spark, folder), Store(spark, location))

"""Ingest instrument folders into one table per dataset and report the load status of every file."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.jobs.publishing import publish, side_by_side
from saltwedge.operators import lab_sheets
from saltwedge.operators.calibration import sample_results, pivot_analytes
from saltwedge.operators.frames import CleaningResult, union_tables
from saltwedge.sources.analyser import ANALYSER_DATASETS, typed_injections
from saltwedge.sources.exports import exports_to_grid, parse_exports
from saltwedge.sources.folders import scan_datasets, scan_folder
from saltwedge.sources.parsers import (
    FileParser,
    apply_parser,
    select_file_contents,
    split_rejected_files,
)
from saltwedge.sources.tables import create_small_dataframe
from saltwedge.storage import filesystem
from saltwedge.storage.scratch import materialise
from saltwedge.storage.store import Store

log = logging.getLogger(__name__)

FILE_REPORT = "file_report"
NO_PARSER_REASON = "no parser for this dataset"

# Parses a DataFrame of files into records with a ``raw_file`` source column.
DatasetParser = Callable[[DataFrame], CleaningResult]
# Converts a grid to typed records with a ``cells`` column, e.g. ``lab_sheets.particulate_cn_records``.
Tabulator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ExportParser:
    """A ``DatasetParser`` that consumes ``parse_exports`` output, so that a job can read all its files in one pass."""

    parse_opened: Callable[[DataFrame], CleaningResult]

    def __call__(self, files: DataFrame) -> CleaningResult:
        return self.parse_opened(parse_exports(files))


@ExportParser
def parse_analyser_runs(opened: DataFrame) -> CleaningResult:
    """Parse analyser exports into sample results with one concentration column per analyte."""
    injections, rejected = typed_injections(opened)
    return CleaningResult(pivot_analytes(sample_results(injections)), rejected)


def sheet_parser(cleaner: Callable[[DataFrame], CleaningResult]) -> ExportParser:
    """Build a parser that reads files of any layout into a grid and applies ``cleaner`` to it."""

    def parse(opened: DataFrame) -> CleaningResult:
        grid, unreadable = split_rejected_files(exports_to_grid(opened))
        rows, rejected = cleaner(grid)
        return CleaningResult(rows, rejected.unionByName(unreadable))

    return ExportParser(parse)


def record_parser(tabulator: Tabulator) -> ExportParser:
    """Build a parser that returns one row per record and one column per distinct header across all files."""

    def parse(opened: DataFrame) -> CleaningResult:
        grid, unreadable = split_rejected_files(exports_to_grid(opened))
        return CleaningResult(
            lab_sheets.pivot_to_sheet_columns(materialise(tabulator(grid))), unreadable
        )

    return ExportParser(parse)


def python_parser(parser: FileParser, schema: str) -> DatasetParser:
    """Build a parser from a custom function that takes a file's path and bytes; see ``apply_parser``."""
    return lambda files: split_rejected_files(
        apply_parser(select_file_contents(files, "raw_file"), parser, schema)
    )


TABULATORS = {
    "PCN": lab_sheets.particulate_cn_records,
    "STATIONS": lab_sheets.station_log_records,
}
ANALYSER_PARSERS = dict.fromkeys(ANALYSER_DATASETS, parse_analyser_runs)
STANDARD_PARSERS = {
    **ANALYSER_PARSERS,
    "NUT": sheet_parser(lab_sheets.clean_nutrients),
    "PP": sheet_parser(lab_sheets.clean_particulate_p),
    **{dataset: record_parser(tabulator) for dataset, tabulator in TABULATORS.items()},
}


def ingest_lab_folders(
    spark: SparkSession, routes: Mapping[str, tuple[str, DatasetParser]], location: str
) -> Store:
    """Run ``ingest_files`` on folders. ``routes`` maps each dataset to its folder and parser.

    A folder that is missing or cannot be listed is recorded in the file report, and its dataset's table is left
    unchanged.
    """
    folders = {dataset: folder for dataset, (folder, _) in routes.items()}
    existing = {
        dataset: folder
        for dataset, folder in folders.items()
        if filesystem.exists(spark, folder)
    }
    files = scan_datasets(spark, existing)
    is_listing_error = F.col("raw_file").endswith("/")
    skipped = [
        (folder, dataset, "folder not found")
        for dataset, folder in folders.items()
        if dataset not in existing
    ]
    skipped += map(
        tuple,
        files.filter(is_listing_error)
        .select("raw_file", "dataset", "read_problem")
        .collect(),
    )
    parsers = {dataset: parser for dataset, (_, parser) in routes.items()}
    for folder, dataset, problem in skipped:
        log.warning("Skipping %s: %s", folder, problem)
        del parsers[dataset]
    return ingest_files(files.filter(~is_listing_error), parsers, location, skipped)


def build_lab_master(
    spark: SparkSession, folders: Mapping[str, str], location: str
) -> Store:
    """Publish sample results from folders of analyser exports. ``folders`` maps each dataset to its path."""
    routes = {
        dataset: (folder, parse_analyser_runs) for dataset, folder in folders.items()
    }
    return ingest_lab_folders(spark, routes, location)


def ingest_files(
    files: DataFrame,
    parsers: Mapping[str, DatasetParser],
    location: str,
    skipped_folders: Sequence[tuple[str, str, str]] = (),
) -> Store:
    """Parse an ``export_files`` table and publish one table per dataset, named after the dataset.

    ``file_report`` has one row per file with its ``records`` count, a ``loaded`` flag and, if it was not loaded,
    the ``problem``; see ``export_formats`` for ``joined_rows``. It also lists ``skipped_folders``, passed as
    ``(path, dataset, problem)`` tuples. A rerun replaces all of these tables in a single commit.
    """
    spark = files.sparkSession
    export_datasets = [
        dataset
        for dataset, parser in parsers.items()
        if isinstance(parser, ExportParser)
    ]
    parsed_exports = (
        parse_exports(files.filter(F.col("dataset").isin(export_datasets)), "dataset")
        if export_datasets
        else None
    )

    def ingest_dataset(dataset: str) -> DataFrame:
        parse, source = (
            (parsers[dataset].parse_opened, parsed_exports)
            if dataset in export_datasets
            else (parsers[dataset], files)
        )
        rows, rejected = parse(source.filter(F.col("dataset") == dataset))
        counts = (
            store.replace(dataset, rows)
            .groupBy("raw_file")
            .agg(F.count("*").alias("records"))
        )
        return union_tables([counts, rejected]).withColumn("dataset", F.lit(dataset))

    no_parser_reason = F.when(~F.col("dataset").isin(*parsers), NO_PARSER_REASON)
    listed_files = files.selectExpr(
        "raw_file", "dataset", "0L AS records", "0L AS joined_rows"
    )
    report_parts = [listed_files.withColumn("problem", no_parser_reason)]
    if skipped_folders:
        report_parts.append(
            create_small_dataframe(
                spark,
                skipped_folders,
                "raw_file string, dataset string, problem string",
            )
        )
    if export_datasets:
        report_parts.append(
            parsed_exports.filter("joined_rows > 0").select(
                "raw_file", "dataset", "joined_rows"
            )
        )
    with Store(spark, location).transaction() as store:
        report_parts += side_by_side(
            spark, *(partial(ingest_dataset, dataset) for dataset in parsers)
        )
        store.replace(FILE_REPORT, _build_file_report(union_tables(report_parts)))
    return store


def write_records(files: DataFrame, tabulator: Tabulator, location: str) -> Store:
    """Publish one instrument's ``records`` (one column per header), ``typed_records`` and ``rejected_files``."""
    grid, unreadable = split_rejected_files(exports_to_grid(parse_exports(files)))
    records = materialise(tabulator(grid))
    wide_records = lab_sheets.pivot_to_sheet_columns(records)
    typed_records = records.drop("cells")
    return publish(
        location,
        typed_records=typed_records,
        records=wide_records,
        rejected_files=unreadable,
    )


def write_folder_records(
    spark: SparkSession, folder: str, tabulator: Tabulator, location: str
) -> Store:
    """Run ``write_records`` on the files in a folder."""
    return write_records(scan_folder(spark, folder), tabulator, location)


def _build_file_report(file_statuses: DataFrame) -> DataFrame:
    record_count_sql = "coalesce(sum(records), 0)"
    return file_statuses.groupBy("raw_file", "dataset").agg(
        F.expr(f"{record_count_sql} AS records"),
        F.expr(f"{record_count_sql} > 0 AS loaded"),
        F.expr(
            f"IF({record_count_sql} > 0, NULL, coalesce(max(problem), 'no usable rows')) AS problem"
        ),
        F.max("joined_rows").alias("joined_rows"),
    )

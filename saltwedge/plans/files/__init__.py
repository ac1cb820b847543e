"""Queries for raw instrument exports and survey workbooks, over ``export_files`` and ``workbooks``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.jobs import lab, locations, reports
from saltwedge.jobs.publishing import publish
from saltwedge.operators import lab_sheets
from saltwedge.operators.frames import CleaningResult, union_tables
from saltwedge.operators.grids import explode_cells
from saltwedge.sources import analyser, exports, preambles, workbooks
from saltwedge.sources.tables import read_table
from saltwedge.storage.scratch import scratch_folder


def _read_analyser_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyser.filter_analyser_files(read_table(spark, data_dir, "export_files"))


def _report_rejected_files(cleaned: CleaningResult) -> DataFrame:
    publish(
        scratch_folder(cleaned.rows.sparkSession, "rejected-files"),
        rejected_files=cleaned.rejected,
    )
    return cleaned.rows


def detect_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each instrument file's layout and size, or mark it as unreadable."""
    formats = exports.export_formats(read_table(spark, data_dir, "export_files"))
    return formats.select("raw_file", "dataset", "layout", "header_cells", "data_rows")


def read_analyser_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all analyser exports into one typed table of injections, and report rejected files."""
    return _report_rejected_files(
        analyser.read_analyser_exports(_read_analyser_files(spark, data_dir))
    )


def apply_custom_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract instrument settings from export preambles with a plug-in parser, and report parse failures."""
    return _report_rejected_files(
        preambles.parse_preamble_settings(read_table(spark, data_dir, "export_files"))
    )


def build_lab_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw exports into one table of sample results per analyser dataset, and return their union."""
    output_dir = scratch_folder(spark, "lab-master")
    store = lab.ingest_files(
        _read_analyser_files(spark, data_dir), lab.ANALYSER_PARSERS, output_dir
    )
    return union_tables(
        store.read(dataset).select(F.lit(dataset).alias("dataset"), "*")
        for dataset in lab.ANALYSER_PARSERS
    )


def ingest_lab_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each instrument's files into a separate cleaned table, and return the per-file ingestion report."""
    files = read_table(spark, data_dir, "export_files")
    store = lab.ingest_files(files, lab.STANDARD_PARSERS, scratch_folder(spark, "lab"))
    return store.read(lab.FILE_REPORT).drop("joined_rows")


def locate_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all instrument results, enriched with each sample's station, time and position."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("export_files", "measurements", "stations")
    )
    return locations.locate_lab_results(
        *tables, scratch_folder(spark, "lab-results")
    ).read(locations.LAB_RESULTS)


def particulate_cn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the particulate carbon and nitrogen exports with one row per record, and return the typed records."""
    files = read_table(spark, data_dir, "export_files").filter("dataset = 'PCN'")
    store = lab.write_records(
        files,
        lab_sheets.particulate_cn_records,
        scratch_folder(spark, "particulate-cn"),
    )
    return store.read("typed_records")


def station_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the field logs with one row per station visit, and return the typed records."""
    files = read_table(spark, data_dir, "export_files").filter("dataset = 'STATIONS'")
    store = lab.write_records(
        files, lab_sheets.station_log_records, scratch_folder(spark, "station-logs")
    )
    return store.read("typed_records")


def run_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write run reports for all text exports, and return an overview of which runs need adjustment or lack checks."""
    store = reports.report_files(
        _read_analyser_files(spark, data_dir), scratch_folder(spark, "folder-reports")
    )
    return store.read("run_overview")


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all non-empty cells from the survey workbooks, and report unreadable workbooks."""
    return explode_cells(
        _report_rejected_files(
            workbooks.read_workbooks(read_table(spark, data_dir, "workbooks"))
        )
    )


def workbook_sheet_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each workbook sheet by the role it would have during ingestion."""
    return workbooks.classify_sheets(read_table(spark, data_dir, "workbooks"))

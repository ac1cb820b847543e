"""Parse carbon and nitrogen analyser exports of any layout into a single typed injections table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.functions.cells import missing_headers_error, cell_at
from saltwedge.functions.times import parse_instrument_time
from saltwedge.functions.values import parse_numbers, to_exact_int
from saltwedge.operators.frames import CleaningResult, union_tables
from saltwedge.schemas import INJECTIONS
from saltwedge.sources.exports import explode_export_rows, parse_exports
from saltwedge.sources.folders import scan_folder
from saltwedge.sources.parsers import split_rejected_files

ANALYSER_DATASETS = ("TNDOC", "DIC")

# Maps the analyser's headers, in export order, to output column names.
ANALYSER_HEADERS = {
    "Type": "sample_type",
    "Anal.": "analyte",
    "Sample Name": "sample_name",
    "Sample ID": "sample_id",
    "Origin": "origin",
    "Cal. Curve": "cal_curve",
    "Manual Dilution": "manual_dilution",
    "Notes": "notes",
    "Date / Time": "date_time",
    "Spl. No.": "spl_no",
    "Inj. No.": "inj_no",
    "Analysis(Inj.)": "analysis",
    "Area": "area",
    "Conc.": "conc",
    "Result": "result_text",
    "Excluded": "excluded",
    "Inj. Vol.": "inj_vol",
}
OPTIONAL_HEADERS = ("Manual Dilution", "Notes", "Inj. No.", "Result", "Inj. Vol.")
REQUIRED_HEADERS = [
    header for header in ANALYSER_HEADERS if header not in OPTIONAL_HEADERS
]


def filter_analyser_files(files: DataFrame) -> DataFrame:
    """Filter an ``export_files`` table to the files from the carbon and nitrogen analyser."""
    return files.filter(F.col("dataset").isin(*ANALYSER_DATASETS))


def read_analyser_folders(spark: SparkSession, *paths: str) -> CleaningResult:
    """Scan the given folders or files and parse them with ``read_analyser_exports``."""
    return read_analyser_exports(
        union_tables(scan_folder(spark, path) for path in paths)
    )


def read_analyser_exports(
    files: DataFrame, *passthrough_columns: str
) -> CleaningResult:
    """Return the injections from all files, numbered in file order, and the rejected files with their reasons.

    Each file is decoded eagerly and only once, however often the results are read. ``passthrough_columns`` names
    columns of ``files``, such as ``dataset``, to retain on the injections.
    """
    return typed_injections(
        parse_exports(files, *passthrough_columns), *passthrough_columns
    )


def typed_injections(
    parsed_exports: DataFrame, *passthrough_columns: str
) -> CleaningResult:
    """Extract injections and rejected files from the output of ``parse_exports``. See ``read_analyser_exports``."""
    text_names = [
        name for name in ANALYSER_HEADERS.values() if INJECTIONS[name] == "string"
    ]
    numeric_names = [
        name for name in ANALYSER_HEADERS.values() if name not in text_names
    ]
    export_rows = explode_export_rows(
        parsed_exports,
        problem=F.coalesce(
            "problem", missing_headers_error("header", REQUIRED_HEADERS)
        ),
        texts=_header_positions(text_names),
        numbers=_header_positions(numeric_names),
    )

    def get_value_expr(name: str) -> str:
        return (
            f"texts[{text_names.index(name)}]"
            if name in text_names
            else f"numbers[{numeric_names.index(name)}]"
        )

    select_exprs = [
        f"{get_value_expr(name)} AS {name}" for name in ANALYSER_HEADERS.values()
    ]
    valid_rows, rejected = split_rejected_files(
        export_rows.withColumns(
            {
                "texts": _select_cells("texts"),
                "numbers": parse_numbers(_select_cells("numbers")),
            }
        )
        .selectExpr(
            *passthrough_columns, "raw_file", "row_no", *select_exprs, "problem"
        )
        .withColumns(
            {
                name: to_exact_int(name)
                for name in numeric_names
                if INJECTIONS[name] == "int"
            }
        )
        .withColumn("date_time", parse_instrument_time("date_time"))
        .withColumnRenamed("date_time", "measured_at")
    )
    return CleaningResult(valid_rows.filter("row_no > 0"), rejected)


def _header_positions(column_names: list[str]) -> Column:
    headers = [
        header for header, name in ANALYSER_HEADERS.items() if name in column_names
    ]
    return F.transform(
        F.lit(headers), lambda header: F.array_position("header", header)
    )


def _select_cells(positions_column: str) -> Column:
    return F.transform(positions_column, lambda position: cell_at("cells", position))

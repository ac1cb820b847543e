"""Read the manually maintained total nitrogen and dissolved organic carbon sheets from workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwedge.functions.cells import missing_headers_error, cell_by_header, extra_cells
from saltwedge.functions.values import parse_number
from saltwedge.operators.frames import CleaningResult
from saltwedge.operators.grids import select_data_rows, extract_sheet_headers
from saltwedge.sources.folders import scan_workbooks
from saltwedge.sources.workbooks import read_workbooks

# Default sheet name, and the mapping of its headers to output column names. The first three headers are required.
SHEET_NAME = "TN_DOC"
SHEET_HEADERS = {
    "Sample ID": "sample_id",
    "TN": "tn",
    "DOC": "doc",
    "Station ID": "station_id",
    "Sample Date": "sample_date",
    "Notes": "notes",
}


def read_master_sheets(
    files: DataFrame, sheet_name: str = SHEET_NAME
) -> CleaningResult:
    """Read entries from all workbooks, rejecting files that are unreadable or lack the sheet or a required header.

    Entries are keyed by ``file_path`` and ``entry_no``, the row number in the sheet. ``tn`` and ``doc`` are parsed
    as numbers, and non-numeric values become null. Other columns remain strings, and unmapped columns are
    collected in ``extra_columns``.
    """
    grid, unreadable = read_workbooks(files, sheet_name, keep_empty=True)
    sheet_error = F.when(F.isnull("sheet_no"), f"no sheet named {sheet_name}")
    error = F.coalesce(
        sheet_error,
        missing_headers_error(F.coalesce("header", F.array()), list(SHEET_HEADERS)[:3]),
    )
    headers = extract_sheet_headers(grid).withColumn("problem", error)
    entries = select_data_rows(
        grid, headers.filter("problem IS NULL"), min_cells=1
    ).select(
        "file_path",
        F.col("row_no").alias("entry_no"),
        *(
            cell_by_header("cells", "header", header).alias(name)
            for header, name in SHEET_HEADERS.items()
        ),
        extra_cells("cells", "header", list(SHEET_HEADERS)).alias("extra_columns"),
    )
    rejected = (
        headers.filter("problem IS NOT NULL")
        .select("file_path", "problem")
        .unionByName(unreadable)
    )
    return CleaningResult(
        entries.withColumns({name: parse_number(name) for name in ("tn", "doc")}),
        rejected,
    )


def read_master_folder(
    spark: SparkSession, path: str, sheet_name: str = SHEET_NAME
) -> CleaningResult:
    """Run ``read_master_sheets`` on a single workbook, or recursively on all workbooks under a folder."""
    return read_master_sheets(scan_workbooks(spark, path), sheet_name)

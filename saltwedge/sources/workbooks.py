"""Parse DataFrames of ``.xlsx`` files into cell grids. Workbooks are parsed in parallel, each by a single task."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.labels import base_name
from saltwedge.operators.frames import CleaningResult
from saltwedge.operators.harmonise import MASTER, STATION, has_role
from saltwedge.skew.partitions import spread
from saltwedge.sources.folders import may_have_extension
from saltwedge.sources.parsers import (
    apply_parser,
    select_file_contents,
    split_rejected_files,
)
from saltwedge.sources.xlsx import read_sheets

# Selects sheets by 1-based index, by name, or by a predicate on the name. None selects all sheets.
SheetSelector = int | str | Callable[[str], bool] | None


def read_workbooks(
    files_df: DataFrame, sheets: SheetSelector = None, keep_empty: bool = False
) -> CleaningResult:
    """Return the non-empty rows of the ``.xlsx`` files in ``files_df`` as a grid, plus the unreadable workbooks.

    A sheet is identified by ``file_path``, ``sheet_no`` and ``sheet_name``. Unselected sheets are not parsed.
    With ``keep_empty``, an empty sheet produces one row with a null ``row_no``, and a workbook with no selected
    sheet produces one row in which ``sheet_no`` is also null.
    """
    grid_df, rejected_df = split_rejected_files(
        parse_workbooks(files_df, sheets), "file_path"
    )
    return CleaningResult(
        grid_df if keep_empty else grid_df.filter("row_no IS NOT NULL"), rejected_df
    )


def classify_sheets(files_df: DataFrame, sheets: SheetSelector = None) -> DataFrame:
    """Return each selected sheet's data row count and whether it is loaded as a station or master sheet."""
    return (
        parse_workbooks(files_df, sheets)
        .filter("problem IS NULL AND sheet_no IS NOT NULL")
        .groupBy("file_path", "sheet_no", "sheet_name")
        .agg(
            base_name("file_path").alias("source_file"),
            has_role(STATION).alias("is_station"),
            has_role(MASTER).alias("is_master"),
            F.expr("greatest(count(row_no) - 1, 0) AS data_rows"),
        )
    )


def parse_workbooks(
    files_df: DataFrame, sheets: SheetSelector, *passthrough_columns: str
) -> DataFrame:
    """Return the ``read_workbooks`` grid with placeholder rows, each file's ``problem`` and ``passthrough_columns``."""
    workbooks_df = select_file_contents(
        files_df.filter(may_have_extension("file_path", ".xlsx")),
        "file_path",
        *passthrough_columns
    )
    schema = "sheet_no int, sheet_name string, row_no bigint, cells array<string>"
    return apply_parser(
        spread(workbooks_df),
        partial(_parse_workbook, sheets=sheets),
        schema,
        "file_path",
        seeks=True,
    )


def _parse_workbook(
    path: str, content: bytes, sheets: SheetSelector
) -> Iterator[tuple]:
    def is_selected(sheet_no: int, sheet_name: str) -> bool:
        return (
            sheets(sheet_name)
            if callable(sheets)
            else sheets in (None, sheet_no, sheet_name)
        )

    for sheet_no, sheet_name, rows in list(read_sheets(content, is_selected)) or [
        (None, None, None)
    ]:
        for row_no, cells in rows or [(None, None)]:
            yield sheet_no, sheet_name, row_no, cells

"""Helpers for spreadsheet rows stored as string arrays. A cell is empty if it is null, '' or out of bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.values import (
    ColumnOrName,
    as_column,
    bind_once,
    null_if_empty,
    strip,
)

# Rows with fewer non-empty cells are titles, footers or stray notes.
MIN_DATA_CELLS = 2


def non_empty_count(cells: ColumnOrName) -> Column:
    """Count the non-empty cells in a row."""
    return F.array_size(F.filter(cells, lambda cell: cell != ""))


def is_data_row(cells: ColumnOrName, min_cells: int = MIN_DATA_CELLS) -> Column:
    """Return whether a row has at least ``min_cells`` non-empty cells."""
    return non_empty_count(cells) >= min_cells


def cell_at(cells: ColumnOrName, col_no: ColumnOrName) -> Column:
    """Return the cell at 1-based position ``col_no``, or null if it is empty or ``col_no`` is 0 or null."""
    return null_if_empty(F.get(cells, (as_column(col_no) - 1).cast("int")))


def cell_by_header(cells: ColumnOrName, header: ColumnOrName, col_name: str) -> Column:
    """Return the cell in the first column named ``col_name``, or null if it is empty or the column is missing."""
    return cell_at(cells, F.array_position(header, col_name))


def cells_to_map(cells: ColumnOrName, header: ColumnOrName) -> Column:
    """Build a map from column name to cell value, with null for empty cells. No values are dropped.

    Cells with a blank or missing header get a positional name such as 'column 7'. Duplicate names get a
    numeric suffix, such as 'Notes (2)'.
    """

    def fill_missing_title(entry: Column, index: Column) -> Column:
        title = F.coalesce(
            entry.title,
            F.when(entry.cell.isNotNull(), F.concat(F.lit("column "), index + 1)),
        )
        return entry.withField("title", title)

    def make_entry(title: Column, cell: Column) -> Column:
        return F.struct(
            F.when(strip(title) != "", title).alias("title"),
            null_if_empty(cell).alias("cell"),
        )

    def to_map(entries: Column) -> Column:
        return F.map_from_arrays(_deduplicate_headers(entries.title), entries.cell)

    return bind_once(
        F.filter(
            F.transform(F.zip_with(header, cells, make_entry), fill_missing_title),
            lambda e: e.title.isNotNull(),
        ),
        to_map,
    )


def extra_cells(
    cells: ColumnOrName, header: ColumnOrName, known_cols: list[str]
) -> Column:
    """Return the non-empty entries of ``cells_to_map`` whose keys are not in ``known_cols``."""
    return F.map_filter(
        cells_to_map(cells, header),
        lambda name, cell: cell.isNotNull() & ~name.isin(known_cols),
    )


def _deduplicate_headers(names: Column) -> Column:
    def append_unique_name(acc: Column, name: Column) -> Column:
        suffixes = F.sequence(F.lit(2), F.array_size(names))
        candidates = F.array_prepend(
            F.transform(suffixes, lambda n: F.format_string("%s (%d)", name, n)), name
        )
        return F.array_append(acc, F.array_except(candidates, acc)[0])

    are_distinct = F.array_size(F.array_distinct(names)) == F.array_size(names)
    return F.when(are_distinct, names).otherwise(
        F.aggregate(names, F.array().cast("array<string>"), append_unique_name)
    )


def missing_headers_error(header: ColumnOrName, required_cols: list[str]) -> Column:
    """Return an error message listing required columns missing from the header, or null if all are present."""
    missing_cols = F.array_except(F.lit(required_cols), header)
    return F.when(
        F.array_size(missing_cols) > 0,
        F.concat(F.lit("missing columns: "), F.array_join(missing_cols, ", ")),
    )

"""Sheets represented as grids: one row per sheet row, with its ``row_no`` and an array of ``cells``.

All other grid columns identify the sheet. Headers vary between sheets, so they are treated as data: each
sheet is aggregated to one row that describes its layout, which is then joined back to its data rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.cells import MIN_DATA_CELLS, is_data_row
from saltwedge.skew.joins import null_safe_join


def sheet_keys(grid: DataFrame) -> list[str]:
    """Return the columns that identify a sheet."""
    return [name for name in grid.columns if name not in ("row_no", "cells")]


def drop_sparse_rows(grid: DataFrame, min_cells: int = MIN_DATA_CELLS) -> DataFrame:
    """Keep the rows with at least ``min_cells`` non-empty cells."""
    return grid.filter(is_data_row("cells", min_cells))


def extract_sheet_headers(grid: DataFrame) -> DataFrame:
    """Return each sheet's first row as ``header``, with its row number as ``header_row``."""
    return grid.groupBy(*sheet_keys(grid)).agg(
        F.min("row_no").alias("header_row"), F.min_by("cells", "row_no").alias("header")
    )


def select_data_rows(
    grid: DataFrame, layouts: DataFrame, min_cells: int = MIN_DATA_CELLS
) -> DataFrame:
    """Return the data rows after each sheet's ``header_row``, joined to the sheet's row in ``layouts``."""
    # Spark underestimates the size of decoded files and would broadcast them in an inner join, so use a left join.
    joined = null_safe_join(
        drop_sparse_rows(grid, min_cells), layouts, sheet_keys(grid), "left"
    )
    return joined.filter("row_no > coalesce(header_row, row_no)")


def find_populated_columns(grid: DataFrame, min_cells: int) -> DataFrame:
    """Return, per sheet, the sorted 1-based indices of columns with at least ``min_cells`` non-empty cells."""
    keys = sheet_keys(grid)
    return (
        grid.selectExpr(*keys, "posexplode(cells) AS (place, cell)")
        .filter("cell != ''")
        .groupBy(*keys, "place")
        .count()
        .filter(f"count >= {min_cells}")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(place + 1)) AS filled"))
    )


def mask_sparse_headers() -> Column:
    """Set ``header`` entries to null for columns not listed in ``filled``, so that lookups skip them."""
    return F.expr(
        "transform(header, (title, place) -> IF(array_contains(filled, place + 1), title, NULL))"
    )


def cells_by_header(names_col: str) -> Column:
    """Map each name in the array column ``names_col`` to its cell by position in ``header``, omitting empty cells."""
    cells_sql = f"transform({names_col}, title -> get(cells, int(array_position(header, title)) - 1))"
    return F.expr(
        f"map_filter(map_from_arrays({names_col}, {cells_sql}), (title, cell) -> cell != '')"
    )


def explode_cells(grid: DataFrame) -> DataFrame:
    """Explode a grid to one row per non-empty ``cell``, with its 1-based ``col_no``."""
    id_cols = [name for name in grid.columns if name != "cells"]
    cells = grid.selectExpr(*id_cols, "posexplode(cells) AS (place, cell)").filter(
        "cell != ''"
    )
    return cells.selectExpr(*id_cols, "place + 1 AS col_no", "cell")

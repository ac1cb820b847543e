"""Cleaners for nutrient, particulate and field-log sheets. Each takes a grid of sheets keyed by ``raw_file``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.cells import (
    missing_headers_error,
    cell_at,
    cell_by_header,
    is_data_row,
    extra_cells,
    cells_to_map,
)
from saltwedge.functions.labels import station_code
from saltwedge.functions.values import contains, parse_number, strip
from saltwedge.operators.frames import CleaningResult
from saltwedge.operators.grids import (
    select_data_rows,
    cells_by_header,
    explode_cells,
    find_populated_columns,
    mask_sparse_headers,
    extract_sheet_headers,
)
from saltwedge.operators.lines import MIN_R_SQUARED, fit_lines, is_poor_fit, solve_for_x
from saltwedge.operators.wide_tables import WideTable, pivot_map_in_groups
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.windows import Windows, alias_columns, apply_group_windows
from saltwedge.storage.scratch import materialise

GRID_COLUMNS = ["raw_file", "row_no", "cells"]

# Nutrient analyser headers: analytes mapped to output column names, and instrument metadata columns.
NUTRIENTS = {
    "NO3 NO2": "no3_no2",
    "PO4": "po4",
    "NO2": "no2",
    "NH4": "nh4",
    "D Si": "d_si",
}
INSTRUMENT_HEADERS = [
    "NeedleNumber",
    "ResultID",
    "Position",
    "SampleType",
    "SampleIdentity",
]

# Field log rows and columns with fewer non-empty cells than this are treated as titles or notes.
MIN_LOG_CELLS = 4


def _select_rejected_files(layouts: DataFrame) -> DataFrame:
    return layouts.filter("problem IS NOT NULL").select("raw_file", "problem")


def empty_rejection_report(grid: DataFrame) -> DataFrame:
    """Return an empty rejection report, for cleaners that accept every sheet."""
    return grid.selectExpr("raw_file", "string(NULL) AS problem").limit(0)


def _nutrient_layouts(grid: DataFrame) -> DataFrame:
    """Return each file's header, with empty columns masked, and its sample column (left of ``NeedleNumber``)."""
    headers = extract_sheet_headers(grid)
    populated_columns = find_populated_columns(
        select_data_rows(grid, headers).select(*GRID_COLUMNS), min_cells=1
    )
    sample_column_sql = "array_max(filter(filled, col_no -> col_no < array_position(header, 'NeedleNumber')))"
    sample_column_error = F.when(
        F.isnull("sample_column"), "no sample column left of NeedleNumber"
    )
    return (
        headers.join(populated_columns, "raw_file", "left")
        .withColumn("header", F.transform(mask_sparse_headers(), strip))
        .withColumn("sample_column", F.expr(sample_column_sql))
        .withColumn(
            "problem",
            F.coalesce(
                missing_headers_error("header", INSTRUMENT_HEADERS), sample_column_error
            ),
        )
    )


def clean_nutrients(sheets: DataFrame) -> CleaningResult:
    """Return one row per sample with its nutrient concentrations. Other named columns go to ``extra_columns``."""
    grid = sheets.select(*GRID_COLUMNS)
    layouts = materialise(_nutrient_layouts(grid))
    named_headers = F.expr(
        """filter(header, (title, place) ->
            title != '' AND NOT contains(title, 'Unnamed') AND place + 1 != sample_column)"""
    )
    extra_headers = F.array_except(
        named_headers, F.lit([*NUTRIENTS, *INSTRUMENT_HEADERS])
    )
    rows = select_data_rows(
        grid, layouts.filter("problem IS NULL").withColumn("further", extra_headers)
    ).select(
        "raw_file",
        "row_no",
        cell_at("cells", "sample_column").alias("sample_id"),
        *(
            parse_number(cell_by_header("cells", "header", title)).alias(name)
            for title, name in NUTRIENTS.items()
        ),
        cells_by_header("further").alias("extra_columns"),
    )
    return CleaningResult(
        rows.filter("sample_id IS NOT NULL"), _select_rejected_files(layouts)
    )


def nutrient_run_quality(sheets: DataFrame) -> DataFrame:
    """Compute the linearity of the standards and the change across drift cups, per accepted file and analyte."""
    grid = sheets.select(*GRID_COLUMNS)
    sample_type = cell_by_header("cells", "header", "SampleType")
    nominal = parse_number(cell_by_header("cells", "header", "SampleIdentity"))
    readings = (
        select_data_rows(grid, _nutrient_layouts(grid).filter("problem IS NULL"))
        .withColumns(
            {
                "nominal": F.when(contains(sample_type, "S"), nominal),
                "is_drift": contains(sample_type, "D"),
            }
        )
        .withColumn(
            "analyte", F.explode(F.array_intersect(F.lit(list(NUTRIENTS)), "header"))
        )
        .withColumn(
            "reading",
            parse_number(cell_at("cells", F.expr("array_position(header, analyte)"))),
        )
        .withColumn(
            "drift_row", F.expr("IF(is_drift AND reading IS NOT NULL, row_no, NULL)")
        )
    )
    runs = fit_lines(
        readings,
        ["raw_file", "analyte"],
        "nominal",
        "reading",
        F.expr("count(nominal, reading) AS standards"),
        F.expr("count(drift_row) AS drift_cups"),
        F.expr("min_by(reading, drift_row) AS first_cup"),
        F.expr("max_by(reading, drift_row) AS last_cup"),
    )
    drift_sql = "IF(drift_cups > 1, try_divide(100 * (last_cup - first_cup), first_cup), NULL) AS drift_pct"
    return runs.selectExpr(
        "raw_file", "analyte", "standards", "r_squared", "drift_cups", drift_sql
    )


def _with_units(grid: DataFrame, files: Windows) -> DataFrame:
    """Return the readings from carbon and nitrogen sheets, each with its sheet's ``header`` and ``units``.

    Readings start at the first row with an all-digit cell (the run number). The preceding row holds the units.
    """
    rows = files.total(
        grid, header_row=F.min("row_no"), header=F.min_by("cells", "row_no")
    )
    rows = rows.filter(F.expr("row_no > header_row") & is_data_row("cells"))
    has_run_number = F.exists("cells", lambda cell: cell.rlike(r"\A[0-9]+\z"))
    rows = files.total(
        rows, first_reading=F.min(F.when(has_run_number, F.col("row_no")))
    )
    preamble_row_no = F.expr("IF(row_no < first_reading, row_no, NULL)")
    rows = files.total(
        rows, units_row=F.max(preamble_row_no), units=F.max_by("cells", preamble_row_no)
    )
    return rows.filter("NOT row_no <=> units_row")


def _with_record_numbers(rows: DataFrame, files: Windows) -> DataFrame:
    return files.running_count(rows, "record_no", F.lit(True))


def clean_particulate_cn(sheets: DataFrame) -> CleaningResult:
    """Return one row per non-empty cell, with the unit from the sheet's units row appended to its header."""
    title = F.coalesce(cell_at("header", "col_no"), F.lit(""))
    header = F.concat_ws(" ", title, cell_at("units", "col_no")).alias("header")
    cells = explode_cells(
        apply_group_windows(sheets.select(*GRID_COLUMNS), ["raw_file"], _with_units)
    )
    return CleaningResult(
        cells.select("raw_file", "row_no", "col_no", header, "cell"),
        empty_rejection_report(sheets),
    )


def particulate_cn_records(sheets: DataFrame) -> DataFrame:
    """Return one row per reading, with known columns typed and all ``cells`` in a map keyed by header and unit."""
    columns = {
        f"{title.lower()}_label": cell_by_header("cells", "header", title)
        for title in ("Run", "Sample")
    }
    for title in ("Weight", "Carbon", "Nitrogen"):
        columns[title.lower()] = parse_number(cell_by_header("cells", "header", title))
        columns[f"{title.lower()}_unit"] = cell_by_header("units", "header", title)
    columns["cn_ratio"] = parse_number(cell_by_header("cells", "header", "C/N"))
    append_unit_sql = "(title, unit) -> concat_ws(' ', coalesce(title, ''), IF(unit = '', NULL, unit))"
    columns["cells"] = cells_to_map(
        "cells",
        F.expr(f"zip_with(header, coalesce(units, array()), {append_unit_sql})"),
    )
    grid = sheets.select(*GRID_COLUMNS)
    readings = apply_group_windows(
        grid,
        ["raw_file"],
        lambda rows, files: _with_record_numbers(_with_units(rows, files), files),
    )
    return readings.select("raw_file", "record_no", *alias_columns(columns))


def clean_particulate_p(sheets: DataFrame) -> CleaningResult:
    """Return one row per phosphorus reading. Standards are labelled with their concentration, such as '0.5'."""
    grid = sheets.select(*GRID_COLUMNS)
    layouts = extract_sheet_headers(grid).withColumn(
        "problem", missing_headers_error("header", ["Sample"])
    )
    label = cell_by_header("cells", "header", "Sample")
    rows = select_data_rows(grid, layouts.filter("problem IS NULL")).select(
        "raw_file",
        "row_no",
        label.alias("sample_label"),
        parse_number(cell_by_header("cells", "header", "Absorbance")).alias(
            "absorbance"
        ),
        (contains(label, ".") & parse_number(label).isNotNull()).alias("is_standard"),
        extra_cells("cells", "header", ["Sample", "Absorbance"]).alias("extra_columns"),
    )
    return CleaningResult(rows, _select_rejected_files(layouts))


def particulate_p_calibration(
    readings: DataFrame, min_r_squared: float = MIN_R_SQUARED
) -> DataFrame:
    """Compute sample concentrations from cleaned phosphorus readings, calibrated against each file's standards."""
    readings = materialise(readings.drop("extra_columns"))
    standards = readings.filter("is_standard").withColumn(
        "nominal", parse_number("sample_label")
    )
    calibrations = fit_lines(standards, ["raw_file"], "nominal", "absorbance")
    samples = readings.filter("NOT is_standard AND sample_label IS NOT NULL")
    return null_safe_join(samples, calibrations, ["raw_file"], "left").select(
        "raw_file",
        "row_no",
        "sample_label",
        "absorbance",
        solve_for_x("absorbance").alias("conc"),
        "r_squared",
        is_poor_fit("r_squared", min_r_squared).alias("flagged"),
    )


def _log_rows(sheets: DataFrame) -> DataFrame:
    """Extract the table rows below each field log's title and add their ``station_code``."""
    grid = sheets.select(*GRID_COLUMNS)
    table = select_data_rows(grid, extract_sheet_headers(grid), MIN_LOG_CELLS).select(
        *GRID_COLUMNS
    )
    layouts = extract_sheet_headers(table).join(
        find_populated_columns(table, MIN_LOG_CELLS), "raw_file"
    )
    code = station_code(
        *(
            cell_by_header("cells", "header", title)
            for title in ("Line", "Letter", "Number")
        )
    )
    rows = select_data_rows(
        grid, layouts.withColumn("header", mask_sparse_headers()), MIN_LOG_CELLS
    )
    return rows.withColumn("station_code", code)


def clean_station_logs(sheets: DataFrame) -> CleaningResult:
    """Return one row per cell of each field log's table, with the source row's station code."""
    rows = (
        _log_rows(sheets)
        .withColumn("col_no", F.explode("filled"))
        .select(
            "raw_file",
            "row_no",
            "col_no",
            cell_at("header", "col_no").alias("header"),
            cell_at("cells", "col_no").alias("cell"),
            "station_code",
        )
    )
    return CleaningResult(rows, empty_rejection_report(sheets))


def station_log_records(sheets: DataFrame) -> DataFrame:
    """Return one row per station visit, with known columns typed and the table's ``cells`` in a map keyed by header."""
    masked_cells = F.expr(
        "transform(cells, (cell, place) -> IF(array_contains(filled, place + 1), cell, NULL))"
    )
    numeric_cols = {"Depth (m)": "depth_m", "Lat": "latitude", "Lon": "longitude"}
    return apply_group_windows(
        materialise(_log_rows(sheets)), ["raw_file"], _with_record_numbers
    ).select(
        "raw_file",
        "record_no",
        "station_code",
        cell_by_header("cells", "header", "Date").alias("log_date"),
        cell_by_header("cells", "header", "Time").alias("log_time"),
        *(
            parse_number(cell_by_header("cells", "header", title)).alias(name)
            for title, name in numeric_cols.items()
        ),
        cell_by_header("cells", "header", "Notes").alias("notes"),
        cells_to_map(masked_cells, "header").alias("cells"),
    )


def pivot_to_sheet_columns(records: DataFrame) -> WideTable:
    """Pivot ``cells`` to one string column per header, replacing typed columns and aligning files by column name."""
    id_cols = [
        name
        for name in ("raw_file", "record_no", "station_code")
        if name in records.columns
    ]
    return pivot_map_in_groups(
        records.select(*id_cols, F.col("cells").alias("extra_columns")), "extra_columns"
    )

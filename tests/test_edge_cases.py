"""Edge case tests for each query, using small tables with hand-calculated expected results."""

import math
from datetime import datetime

import pytest
from pytest import approx

from saltwedge.plans import analyser, master, runs, sheets, stations, warehouse
from tests.support.tables import read_stored_rows, write_tables
from tests.support.worked_run import WORKED_RUN

# Length of one degree of longitude at the equator, in metres.
METRES_PER_DEGREE = math.radians(6378137)
# Standards as (concentration, area): a perfect fit with slope 2, and a fit with slope 0.5 and R-squared 0.25.
GOOD = [(0, 0), (1, 2), (2, 4)]
POOR = [(0, 0), (1, 2), (2, 1)]


def assert_rows(result_df, *expected):
    actual = sorted(
        map(tuple, result_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert actual == [
        tuple(approx(v, abs=1e-6) if type(v) in (int, float) else v for v in row)
        for row in expected
    ]


def run(raw_file, analyte, run_date, standards, **samples):
    """Build a run's injection rows: standards first, then samples passed as name=concentration."""
    rows = [
        {
            "sample_type": "Standard",
            "origin": f"{analyte}.cal",
            "spl_no": level,
            "conc": conc,
            "area": area,
        }
        for level, (conc, area) in enumerate(standards, 1)
    ]
    sample_fields = {"sample_type": "Unknown", "cal_curve": f"{analyte}.cal"}
    rows += [
        sample_fields | {"sample_name": sample, "conc": conc}
        for sample, conc in samples.items()
    ]
    run_fields = {
        "raw_file": raw_file,
        "analyte": analyte,
        "analysis": analyte,
        "excluded": 0,
        "date_time": f"{run_date} 0:00:00",
    }
    return [run_fields | row | {"row_no": row_no} for row_no, row in enumerate(rows, 1)]


def make_grid_rows(rows, **sheet_fields):
    return [
        sheet_fields | {"row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes input tables and returns the (spark, data_dir) query arguments."""
    return lambda **rows_by_table: (spark, write_tables(tmp_path, **rows_by_table))


@pytest.fixture
def campaign(tables):
    injections = [
        *run("a", "TN", "2020/1/1", GOOD, s1=1.0, s2=None),
        *run("b", "TN", "2021/1/1", POOR, s1=3.0, s3=5.0),
        *run("c", "TN", "2021/1/1", GOOD),
        *run("d", "TN", "2021/1/1", [], s3=7.0),
        *run("e", "TN", "2023/1/1", [], QC=1.0),
        *run("f", "NPOC", "never", [], s1=10.0),
    ]
    entries = [
        ("s1", "2.2", "BDL"),
        ("s1", "2.3", ""),
        ("s2", "", "4"),
        ("s3 ", "1", "1"),
        (None, "-999999", ""),
    ]
    master_rows = [
        dict(zip(("sample_id", "tn", "doc"), entry), entry_no=entry_no)
        for entry_no, entry in enumerate(entries, 1)
    ]
    return tables(injections=injections, sample_master=master_rows)


def test_calibration_point_residuals(tables):
    assert_rows(
        analyser.calibration_points(
            *tables(injections=WORKED_RUN + run("flat", "TN", "", [(0, 1), (1, 1)]))
        ),
        ("TNDOC0412.txt", 2, "a.cal", 0, 1, 1.25, -0.25, True),
        ("TNDOC0412.txt", 3, "a.cal", 10, 38, 40.75, -2.75, True),
        ("TNDOC0412.txt", 4, "a.cal", 10, 44, 40.75, 3.25, True),
        ("TNDOC0412.txt", 5, "a.cal", 20, 80, 80.25, -0.25, True),
    )


def test_recalculation_ignores_excluded_injection(tables):
    expected_conc = ((17 + 19 + 20) / 3 - 1.25) / 3.95
    result_df = analyser.recalculate_concentrations(*tables(injections=WORKED_RUN))
    assert_rows(
        result_df,
        (
            "TNDOC0412.txt",
            "a.cal",
            "101",
            3,
            4.4,
            expected_conc,
            expected_conc - 4.4,
            "flagged",
        ),
    )


def test_bracketing_checks_ignore_empty_vials(tables):
    result_df = analyser.bracketing_checks(*tables(injections=WORKED_RUN)).drop(
        "raw_file", "curve_id", "sample_name"
    )
    assert_rows(
        result_df, (8, 7, 12, -2.5, 5), (9, 7, 12, -2.5, 5), (13, 12, None, 5, None)
    )


def test_calibration_history_compares_only_consecutive_years(campaign):
    assert_rows(
        analyser.calibration_history(*campaign),
        ("TN.cal", 2020, 1, 1, 0, 2, 1, None),
        ("TN.cal", 2021, 3, 2, 1, 1.25, 0.25, -0.75),
        ("TN.cal", 2023, 1, 0, 0, None, None, None),
    )


def test_fallback_curve_is_strictly_earlier_with_ties_broken_by_file_name(campaign):
    assert_rows(
        analyser.borrow_earlier_curve(*campaign),
        ("d", "TN.cal", datetime(2021, 1, 1), "a", 1, 366 * 24),
        ("e", "TN.cal", datetime(2023, 1, 1), "b", 0.25, 730 * 24),
        ("f", "NPOC.cal", None, None, None, None),
    )


def test_within_level_variance_flags_only_injection_fit(tables):
    unnumbered_rows = [row | {"spl_no": None} for row in run("c", "TN", "", GOOD)]
    injections = (
        WORKED_RUN
        + run("a", "TN", "", GOOD)
        + run("b", "TN", "", POOR)
        + unnumbered_rows
    )
    assert_rows(
        analyser.compare_calibration_methods(*tables(injections=injections)),
        ("TNDOC0412.txt", "NPOC", 0.994186, 0.999947, "injection fit flags"),
        ("a", "TN", 1, 1, "both pass"),
        ("b", "TN", 0.25, 0.25, "both flag"),
        ("c", "TN", 1, None, "one fit only"),
    )


def test_rerun_worklist_excludes_samples_with_a_valid_result(campaign):
    assert_rows(
        analyser.rerun_worklist(*campaign),
        ("s1", "NPOC", 1, 0, 1, None, ["f"]),
        ("s2", "TN", 1, 0, 0, 1, ["a"]),
        ("s3", "TN", 2, 1, 1, 0.25, ["b", "d"]),
    )


def test_label_audit_reports_nonstandard_labels(tables):
    labels = [
        ("QC", " 2e1 "),
        ("QC", None),
        ("QC", ""),
        ("QC", None),
        ("qc", "Check"),
        ("H", "1"),
        ("\t", None),
    ]
    injections = [
        {
            "raw_file": "a",
            "row_no": row_no,
            "sample_type": "Unknown",
            "sample_name": name,
            "sample_id": sample_id,
        }
        for row_no, (name, sample_id) in enumerate(
            [*labels, ("QC", "Rinse"), ("QC", "Spike")], 1
        )
    ]
    assert_rows(
        analyser.check_label_audit(*tables(injections=injections)).drop("raw_file"),
        ("\t", None, "no name", 1, 7),
        ("H", "1", "short name", 1, 6),
        ("QC", None, "odd id", 2, 2),
        ("QC", "", "odd id", 1, 3),
        ("qc", "Check", "odd name", 1, 5),
    )


def test_duplicate_runs_require_same_rows_in_same_order(tables):
    areas = {
        "a": [1, None],
        "renumbered": [1, -999999],
        "reversed": [None, 1],
        "doubled": [1, 1, None],
    }
    injections = [
        {"raw_file": name, "row_no": position * len(name), "area": area}
        for name, values in areas.items()
        for position, area in enumerate(values, 1)
    ]
    assert_rows(
        analyser.find_copied_runs(*tables(injections=injections)),
        ("a", "a", 2, 2),
        ("renumbered", "a", 2, 2),
    )


def test_excluded_row_does_not_split_analyte_segment(tables):
    extra_rows = [("IC", 1), ("TN", 0), (None, 0), (None, 0), ("TN", 0)]
    injections = run("a", "TN", "", GOOD, s1=1.0) + [
        {"raw_file": "a", "row_no": row_no, "analyte": analyte, "excluded": excluded}
        for row_no, (analyte, excluded) in enumerate(extra_rows, 5)
    ]
    result_df = runs.analyte_segments(*tables(injections=injections)).drop("raw_file")
    assert_rows(
        result_df, (1, "TN", 1, 6, 5, 3), (2, None, 7, 8, 2, 3), (3, "TN", 9, 9, 1, 3)
    )


def test_repeated_results_fan_out_backfill_counts(campaign):
    assert_rows(
        master.backfill_counts(*campaign), ("DOC", 2, 2, 6, 4, 2), ("TN", 3, 4, 5, 2, 0)
    )


def test_difference_of_exactly_ten_percent_is_not_a_discrepancy(campaign):
    assert_rows(master.master_disagreements(*campaign), (2, "TN", "s1", 2.3, 2, 2, 0.3))


def test_sample_id_with_trailing_whitespace_is_unmatched(campaign):
    assert_rows(
        master.unmatched_samples(*campaign),
        ("s2", "TN", "no result", 1),
        ("s3", "TN", "not in master", 2),
    )


def test_nutrient_drift_requires_positive_first_reading(tables):
    cups = [
        ("S1", "0", "0", "1"),
        ("S2", "1", "2", "1"),
        ("S3", "2", "1", "BDL"),
        ("s4", "3", "9", "9"),
    ]
    cups += [("D", "x", "4", "0"), ("D", "x", "BDL", "3"), ("D", "x", "5", "")]
    header = [
        "Cup",
        "NeedleNumber",
        "ResultID",
        "Position",
        "SampleType",
        "SampleIdentity",
        "PO4",
        "NH4",
        "NO2",
    ]
    sheet = make_grid_rows(
        [header, *(["c", "1", "1", "1", *cup] for cup in cups)],
        raw_file="a",
        dataset="NUT",
    )
    result_df = sheets.nutrient_run_quality(*tables(lab_sheets=sheet))
    assert_rows(result_df, ("a", "NH4", 2, None, 2, None), ("a", "PO4", 3, 0.25, 2, 25))


def test_phosphorus_standard_labels_require_decimal_point(tables):
    rows = [
        ["Sample", "Absorbance"],
        ["0.0", "1"],
        ["2.0", "5"],
        ["4", "0"],
        ["Blank", "n/a"],
    ]
    sheet = make_grid_rows(rows, raw_file="a", dataset="PP") + make_grid_rows(
        rows[:2] + rows[3:4], raw_file="b", dataset="PP"
    )
    assert_rows(
        sheets.particulate_p_calibration(*tables(lab_sheets=sheet)),
        ("a", 4, "4", 0, -0.5, 1, False),
        ("a", 5, "Blank", None, None, 1, False),
        ("b", 3, "4", 0, None, None, None),
    )


def test_station_log_cleaning_drops_title_row_and_sparse_column(tables):
    title = ["a", "wide", "title", "row"]
    header = ["Notes", "Line", "Letter", "Number", "Lat"]
    rows = [
        title,
        header,
        *[["", "M", "A", "1", "30"]] * 3,
        ["rain", "M", "", "2", "31"],
        ["", "M", "B", "3"],
    ]
    result_df = sheets.clean_station_logs(
        *tables(lab_sheets=make_grid_rows(rows, raw_file="a", dataset="STATIONS"))
    )
    assert_rows(
        result_df.groupBy("row_no", "station_code").count(),
        *((row_no, "MA-1", 4) for row_no in (3, 4, 5)),
        (6, None, 4),
    )
    last_row_df = result_df.filter("row_no = 6").select("col_no", "header", "cell")
    assert_rows(
        last_row_df,
        (2, "Line", "M"),
        (3, "Letter", None),
        (4, "Number", "2"),
        (5, "Lat", "31"),
    )


@pytest.fixture
def surveys(tables, sample_dir):
    rows = [
        ["pH", " PH ", " ", "Wind (m/s)", "??"],
        [" BDL", "BDL", "x", "calm"],
        ["-9.99999e5", "bdl"],
        ["\t", "7"],
    ]
    master_rows = make_grid_rows(
        rows, file_path="b", sheet_name="MASTER"
    ) + make_grid_rows([["ph"], ["BDL"]], file_path="a", sheet_name="master")
    ignored_rows = make_grid_rows(rows, file_path="b", sheet_name="Notes")
    return tables(
        cruise_sheets=master_rows + ignored_rows,
        header_aliases=read_stored_rows(sample_dir, "header_aliases"),
    )


def test_harmonise_headers_flags_name_collisions(surveys):
    assert_rows(
        warehouse.harmonise_headers(*surveys).drop("sheet_name", "sheet_role"),
        ("a", 1, "ph", "ph", True, False),
        ("b", 1, "pH", "ph", True, True),
        ("b", 2, " PH ", "ph", True, True),
        ("b", 4, "Wind (m/s)", "wind_m_s", False, False),
        ("b", 5, "??", "", False, False),
    )


def test_invalid_numeric_cells_exclude_sentinels_and_blanks(surveys):
    assert_rows(
        warehouse.rejected_number_cells(*surveys),
        ("ph", "BDL", 3, 2, "a"),
        ("ph", "bdl", 1, 1, "b"),
    )


@pytest.fixture
def backlog(tables):
    existing = [
        {
            "station_id": "A",
            "layer": "S",
            "ph": 7,
            "temp_c": -999999,
            "source_file": "x",
        }
    ]
    incoming = [
        (1, 1, " A", 8, "y"),
        (1, 1, " A", 8, "y"),
        (1, 2, "A", 7, "x"),
        (1, 3, None, 7, "x"),
    ]
    incoming += [(2, 1, "A", 7, "x"), (2, 2, " ", 7, "x")]
    loads = [
        dict(
            zip(("load_id", "row_no", "station_id", "ph", "source_file"), row),
            temp_c=math.nan,
        )
        for row in incoming
    ]
    return tables(measurements=existing, measurement_loads=loads)


def test_change_detection_compares_each_load_with_stored_table(backlog):
    assert_rows(
        warehouse.detect_measurement_changes(*backlog),
        (1, 1, "A", None, "S", "changed", ["ph", "source_file"]),
        (1, 3, "-999999", None, "S", "new", []),
        (2, 2, "-999999", None, "S", "new", []),
    )


def test_upsert_counts_apply_loads_sequentially(backlog):
    assert_rows(
        warehouse.upsert_counts(*backlog), (1, 3, 2, 1, 1, 0), (2, 2, 0, 0, 1, 1)
    )


def make_measurement_rows(*rows):
    return [
        {
            "station_id": station,
            "sampled_at": month and datetime(*month, 1),
            "npoc_ppm": ppm,
        }
        for station, month, ppm in rows
    ]


def test_completeness_distinguishes_sentinels_from_other_missing_values(tables):
    rows = make_measurement_rows(
        *(("A", (2020, 1), ppm) for ppm in (1, 2, math.inf, None)),
        ("B", (2020, 2), -999999),
    )
    result_df = stations.variable_completeness(
        *tables(measurements=rows + make_measurement_rows(("A", None, math.nan)))
    )
    assert result_df.count() == 42
    npoc_df = result_df.filter("variable = 'npoc_ppm'").drop("variable")
    assert_rows(npoc_df, (None, 1, 0, 0, 1, 0, 0), (2020, 5, 2, 1, 2, 0.4, 1))


def test_map_extent_uses_listed_stations_and_value_range_uses_measured_stations(tables):
    locations = [("A", 0, 0), ("unmeasured", 0, 1), ("off the map", 90, 50)]
    station_rows = [
        dict(zip(("station_id", "latitude", "longitude"), location))
        for location in locations
    ]
    rows = make_measurement_rows(("A", None, 1), ("A", None, 3), ("unlisted", None, 10))
    result_df = stations.map_extent(
        *tables(measurements=rows, stations=station_rows)
    ).filter("variable IN ('npoc_ppm', 'ph')")
    bounds = (-0.03 * METRES_PER_DEGREE, 1.03 * METRES_PER_DEGREE, 0, 0)
    assert_rows(
        result_df, ("npoc_ppm", 2, 6, 10, *bounds), ("ph", None, None, None, *bounds)
    )


def test_position_offsets_wrap_at_antimeridian(tables):
    station = {"station_id": "A", "latitude": 0, "longitude": 180}
    samples = [
        station | {"longitude": longitude}
        for longitude in (180, 179.998, -179.996, 179.99, 181, None)
    ]
    result_df = stations.sample_position_offsets(
        *tables(measurements=samples, stations=[station])
    )
    assert_rows(
        result_df, ("A", 4, 0.003 * METRES_PER_DEGREE, 0.01 * METRES_PER_DEGREE, 1)
    )


def test_anomaly_rolling_window_includes_eleven_preceding_calendar_months(tables):
    rows = make_measurement_rows(
        ("A", (2020, 1), 1),
        ("A", (2020, 1), 3),
        ("A", (2020, 12), 5),
        ("A", (2021, 1), 8),
    )
    assert_rows(
        stations.monthly_anomalies(*tables(measurements=rows)),
        ("A", 2020, 1, 2, 5, -3, -3),
        ("A", 2020, 12, 5, 5, 0, -1.5),
        ("A", 2021, 1, 8, 5, 3, 1.5),
    )


def test_trend_overview_counts_only_series_with_an_observation_pair(tables):
    slopes = {"up": 1, "down": -3, "unlisted": 0, "untyped": 2}
    rows = make_measurement_rows(
        *(
            (name, (2010 + step, 6), step * slope)
            for name, slope in slopes.items()
            for step in range(5)
        )
    )
    station_types = {"up": "Bay", "down": "Bay", "untyped": "-999999", "once": "Pier"}
    station_rows = [
        {"station_id": name, "station_type": station_type}
        for name, station_type in station_types.items()
    ]
    result_df = stations.trend_overview(
        *tables(
            measurements=rows + make_measurement_rows(("once", (2010, 1), 1)),
            stations=station_rows,
        )
    )
    assert_rows(
        result_df,
        ("npoc_ppm", "Bay", 2, 1, 1, 0, -1),
        ("npoc_ppm", "unknown", 2, 1, 0, 1, 1),
    )


def test_high_check_points_and_standard_level_means(tables):
    query_args = tables(injections=WORKED_RUN)
    raw_file = "TNDOC0412.txt"
    assert_rows(
        analyser.high_check_points(*query_args),
        (raw_file, 7, "a.cal", 19.5, 20, datetime(2024, 4, 12, 9), 0, 19.5),
        (raw_file, 12, "a.cal", 21, 20, datetime(2024, 4, 12, 11), 2, 21),
    )
    levels = [(1, 1, 0, 1), (2, 2, 10, 41), (3, 1, 20, 80)]
    assert_rows(
        runs.standard_level_means(*query_args),
        *((raw_file, "NPOC", *level) for level in levels),
    )


def test_drift_is_unchanged_when_top_standard_count_exceeds_threshold(
    tables, monkeypatch
):
    query_args = tables(injections=WORKED_RUN)
    expected = analyser.high_check_drift(*query_args).collect()
    monkeypatch.setattr("saltwedge.operators.calibration._FEW_TOP_STANDARDS", 0)
    assert analyser.high_check_drift(*query_args).collect() == expected and expected[
        0
    ].drift_per_hour == approx(0.75)


def test_repeated_results_fan_out_when_pairing_analytes(campaign):
    pairs = [
        ("s1", 10, 1, "f", "a"),
        ("s1", 10, 3, "f", "b"),
        ("s3", None, 5, None, "b"),
        ("s3", None, 7, None, "d"),
    ]
    assert_rows(master.align_analytes(*campaign), *pairs)


def test_duplicate_master_columns_coalesce_to_leftmost_non_empty_cell(
    tables, sample_dir
):
    header = [" STATION ", "Date", "Time (local)", "pH", "PH"]
    rows = [
        header,
        ["A ", "2020-01-02", "9:30", "", "7.5"],
        [],
        ["", "soon", "", "BDL", "8"],
    ]
    sheet = make_grid_rows(rows, file_path="x/a.xlsx", sheet_name="Master")
    aliases = read_stored_rows(sample_dir, "header_aliases")
    result_df = warehouse.harmonise_master_sheets(
        *tables(cruise_sheets=sheet, header_aliases=aliases)
    )
    assert_rows(
        result_df.select(
            "row_no", "station_id", "sampled_at", "layer", "ph", "source_file"
        ),
        (2, "A", datetime(2020, 1, 2, 9, 30), "S", 7.5, "a.xlsx"),
        (4, "-999999", None, "S", None, "a.xlsx"),
    )


def test_station_summary_and_pooled_trend(tables):
    readings = [
        ("A", 2020, 1.0),
        ("B", 2020, 3.0),
        ("A", 2021, 4.0),
        ("A", 2022, 10.0),
        ("B", 2022, -999999.0),
    ]
    rows = [
        {"station_id": name, "sampled_at": datetime(year, 6, 1), "ph": ph}
        for name, year, ph in readings
    ]
    query_args = tables(measurements=rows)
    summary_df = stations.station_summary(*query_args).filter("variable = 'ph'")
    assert_rows(
        summary_df,
        ("A", "ph", 3, 5, 4, 1, 10, math.sqrt(21)),
        ("B", "ph", 1, 3, 3, 3, 3, None),
    )
    z = 2 / math.sqrt(11 / 3)
    trend_df = stations.pooled_trends(*query_args).filter("variable = 'ph'")
    assert_rows(
        trend_df, ("ph", 3, 3, 11 / 3, z, math.erfc(z / math.sqrt(2)), "no trend", 4)
    )

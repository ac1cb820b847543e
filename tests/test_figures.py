"""Saved figures are valid SVG and plot the data at the correct positions."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

from pyspark.errors import PySparkException
from pytest import approx, raises

from saltwedge.figures.analyser import render_qa_figures
from saltwedge.figures.stations import render_seasonal_figures, render_station_map
from saltwedge.figures.svg import PLOT_WIDTH
from saltwedge.plans import analyser, stations
from saltwedge.sources.tables import read_injections, read_table
from tests.support.tables import make_df, run_reference_sql, write_tables
from tests.support.worked_run import WORKED_RUN


def parse_panels(figure):
    return ElementTree.parse(figure.figure_path.removeprefix("file:")).findall("{*}g")


def words(panel):
    return "\n".join(panel.itertext())


def marks(panel):
    circles = (
        (float(circle.get("cx")), float(circle.get("cy")))
        for circle in panel.findall("{*}circle")
    )
    return sorted(circle for circle in circles if circle[0] <= PLOT_WIDTH)


def test_renders_one_qa_figure_per_run_and_analyte_with_all_curves(spark, data_dir):
    curves = defaultdict(list)
    for curve in sorted(
        run_reference_sql("calibration_curves", data_dir),
        key=lambda row: row["curve_id"],
    ):
        curves[curve["raw_file"], curve["analyte"]].append(curve)
    timed_checks = {
        (row["raw_file"], row["curve_id"]): row["timed_checks"]
        for row in run_reference_sql("high_check_drift", data_dir)
    }
    figures = analyser.render_qa_figures(spark, data_dir).collect()
    assert (
        len({figure.figure_path for figure in figures}) == len(figures) == len(curves)
    )
    for figure in figures:
        expected_curves, panels = curves[figure.raw_file, figure.analyte], parse_panels(
            figure
        )
        for curve, calibration, drift in zip(
            expected_curves, panels[::2], panels[1::2], strict=True
        ):
            assert curve["curve_status"] in words(calibration)
            assert ("not available" in words(drift)) != (
                (figure.raw_file, curve["curve_id"]) in timed_checks
            )
        assert sum(len(marks(panel)) for panel in panels) == figure.marks
        assert figure.points == sum(
            c["standards"] + timed_checks.get((figure.raw_file, c["curve_id"]), 0)
            for c in expected_curves
        )


def test_rejects_figure_path_without_uri_scheme(spark, tmp_path):
    with raises(PySparkException, match="has no scheme"):
        render_qa_figures(
            read_injections(spark, write_tables(tmp_path, injections=WORKED_RUN))
        )


def test_qa_figure_is_drawn_to_scale_and_saved_under_output_root(spark, tmp_path):
    path_traversal_rows = [
        row | {"raw_file": "../<runs>/a & b.txt"} for row in WORKED_RUN
    ]
    injections_df = read_injections(
        spark, write_tables(tmp_path, injections=path_traversal_rows)
    )
    (figure,) = render_qa_figures(injections_df, str(tmp_path / "root")).collect()
    assert (
        Path(figure.figure_path.removeprefix("file:"))
        .resolve()
        .is_relative_to(tmp_path / "root")
    )

    calibration, drift = parse_panels(figure)
    (left, bottom), *_, (right, top) = positions = marks(calibration)
    values = [
        (20 * (x - left) / (right - left), 1 + 79 * (y - bottom) / (top - bottom))
        for x, y in positions
    ]
    assert values == [
        approx(point, abs=0.7) for point in [(0, 1), (10, 44), (10, 38), (20, 80)]
    ]
    assert "R² = 0.9942, flagged" in words(calibration)
    y1, y2 = (float(drift.find("{*}svg/{*}line").get(name)) for name in ("y1", "y2"))
    assert [y1 + (y2 - y1) * x / PLOT_WIDTH - y for x, y in marks(drift)] == approx(
        [0, 0], abs=1.5
    )


def test_run_figures_flag_manual_adjustment_and_missing_drift_checks(spark, data_dir):
    runs = {
        (run["raw_file"], run["analyte"]): run
        for run in run_reference_sql("run_overview", data_dir)
    }
    for figure in analyser.render_run_figures(spark, data_dir).collect():
        run, (levels, checks, samples) = runs.pop(
            (figure.raw_file, figure.analyte)
        ), parse_panels(figure)
        assert ("needs manual adjustment" in words(levels)) == bool(
            run["needs_adjustment"]
        )
        assert ("not available" in words(checks)) != run["drift_check_available"]
        assert len(marks(samples)) <= run["sample_blocks"]
    assert not any(
        run["sample_blocks"] or run["drift_check_available"] or run["r_squared"]
        for run in runs.values()
    )


def parse_plotted_stations(figures):
    """Return each station's fill colour and the set of labelled stations."""
    tiles = [parse_panels(figure)[0] for figure in figures]
    fills = [
        (mark[0].text, mark.get("fill"))
        for tile in tiles
        for mark in tile.findall("{*}circle")
        if len(mark)
    ]
    assert len(dict(fills)) == len(fills)
    return (
        dict(fills),
        {text.text for tile in tiles for text in tile.findall("{*}text")}
        & dict(fills).keys(),
    )


def test_map_plots_every_station_and_labels_extremes(spark, sample_dir, tmp_path):
    tables = (
        read_table(spark, sample_dir, name) for name in ("measurements", "stations")
    )
    figures = render_station_map(
        *tables, str(tmp_path), "npoc_ppm", "median", tile_stations=20
    ).collect()
    expected_rows = [
        row
        for row in run_reference_sql("station_map_table", sample_dir)
        if row["x"] is not None
    ]
    fills, labelled = parse_plotted_stations(figures)
    assert {name: fill == "none" for name, fill in fills.items()} == {
        row["station_id"]: row["npoc_ppm_median"] is None for row in expected_rows
    }
    assert labelled == {row["station_id"] for row in expected_rows if row["is_extreme"]}
    assert max(figure.marks for figure in figures) == 20


def test_adjacent_extremes_are_both_labelled_and_coloured_by_value(spark, tmp_path):
    readings = [("low", 30.0, 0), ("high", 30.003, 50), ("far", 40.0, 25)]
    rows = [
        {"station_id": name, "latitude": latitude, "longitude": -88, "ph": ph}
        for name, latitude, ph in readings
    ]
    tables = (make_df(spark, name, rows) for name in ("measurements", "stations"))
    fills, labelled = parse_plotted_stations(
        render_station_map(*tables, str(tmp_path), "ph").collect()
    )
    assert labelled >= {"low", "high"} and (fills["low"], fills["high"]) == (
        "#86b6ef",
        "#0d295c",
    )


def test_seasonal_figures_include_trend_label(spark, data_dir):
    expected_trends = {
        row["station_id"]: row["trend"]
        for row in run_reference_sql("station_trends", data_dir)
    }
    for figure in stations.render_seasonal_figures(spark, data_dir).collect():
        assert expected_trends.pop(figure.station_id) in words(parse_panels(figure)[0])
    assert not expected_trends


def test_mark_count_is_bounded_for_large_input(spark, tmp_path):
    rows = (
        {"station_id": "A", "sampled_at": datetime(2020, 1, 1), "ph": i / 7}
        for i in range(20_000)
    )
    (figure,) = render_seasonal_figures(
        make_df(spark, "measurements", rows), str(tmp_path), "ph"
    ).collect()
    assert 100 < figure.marks <= 131 and figure.points == 20_000

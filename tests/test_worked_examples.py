"""Tests for small examples with known results and for options the built-in queries leave at their defaults."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pytest import approx

from saltwedge.functions.stats import two_sided_p_value
from saltwedge.functions.times import (
    combine_date_time,
    parse_instrument_time,
    whole_seconds,
)
from saltwedge.functions.values import parse_number
from saltwedge.operators import calibration, series, trends
from saltwedge.operators.wide_tables import pivot_map
from saltwedge.operators.maps import extreme_stations, station_locations
from saltwedge.operators.station_stats import station_aggregate
from saltwedge.plans import analyser, runs
from tests.support.odd_tables import INVALID_NUMBERS, VALID_NUMBERS
from tests.support.tables import make_df, write_tables
from tests.support.worked_run import WORKED_RUN


def evaluate(spark, function, inputs, kind="string"):
    return [
        value
        for (value,) in spark.createDataFrame(inputs, kind)
        .select(function("value"))
        .collect()
    ]


def approx_six_decimals(*values):
    return approx(values, abs=1e-6)


def test_single_run_results_by_calibration_curve(spark, tmp_path):
    data_dir = write_tables(tmp_path, injections=WORKED_RUN)
    (result,) = analyser.carbon_nitrogen_results(spark, data_dir).collect()
    assert result[2:] == approx_six_decimals("101", "NPOC", 4.4, 0.994186, "flagged", 5)
    assert analyser.calibration_curves(spark, data_dir).select(
        "slope", "intercept"
    ).first() == approx_six_decimals(3.95, 1.25)
    assert analyser.high_check_drift(spark, data_dir).first()[
        2:
    ] == approx_six_decimals(2, 5, 2, 0.75, 19.5)
    lenient_df = calibration.sample_results(
        make_df(spark, "injections", WORKED_RUN), min_r_squared=0.99
    )
    assert lenient_df.first().curve_status == "ok"


def test_single_run_results_in_injection_order(spark, tmp_path):
    data_dir = write_tables(tmp_path, injections=WORKED_RUN)
    assert runs.level_calibration(spark, data_dir).first()[3:] == approx_six_decimals(
        3.95, 1.166667, 0.999947, False
    )
    assert runs.inverse_calibration(spark, data_dir).first()[3:] == approx_six_decimals(
        0.253151, -0.294809, 0.999893
    )
    checks = (
        runs.qc_check_series(spark, data_dir)
        .orderBy("check_no")
        .select("series", "mean_conc")
        .collect()
    )
    assert checks == [
        ("low", 2.0),
        ("high", 19.5),
        ("low", 2.1),
        ("high", 21.0),
        ("low", 1.5),
    ]
    ordered_df = runs.legacy_run_reports(spark, data_dir).orderBy("first_row_no")
    legacy_rows = ordered_df.select("run_name", "label", "conc_mg_l").collect()
    mean_with_excluded_replicate = approx((4.0 + 4.4 + 9.9) / 3)
    assert legacy_rows == [
        ("DOC0412", "101", mean_with_excluded_replicate),
        ("DOC0412", "101", 4.8),
    ]


def test_trim_runs_applies_rules_in_order(spark, tmp_path):
    rows = [("Unknown", "IC", 1)] * 2 + [("Standard", "IC", 1), ("Standard", "IC", 2)]
    rows += [("Standard", "NPOC", level) for level in (1, 2, 1, 2, 3)] + [
        ("Unknown", "NPOC", 1)
    ]
    injections = [
        {
            "raw_file": "a",
            "row_no": row_no,
            "sample_type": sample_type,
            "analyte": analyte,
            "spl_no": level,
        }
        for row_no, (sample_type, analyte, level) in enumerate(rows, 1)
    ]
    trimmed_df = runs.trim_runs(spark, write_tables(tmp_path, injections=injections))
    reasons = [row.cut_reason for row in sorted(trimmed_df.collect())]
    assert (
        reasons
        == ["leading_unknown"] * 2
        + ["orphan_standard"] * 2
        + ["failed_standard"] * 2
        + [None] * 4
    )


@pytest.mark.parametrize("sign, verdict", [(1, "increasing"), (-1, "decreasing")])
def test_seasonal_trend(spark, sign, verdict):
    rows = [
        {
            "station_id": "A",
            "sampled_at": datetime(year, month, 1),
            "ph": value and sign * value,
        }
        for month, values in ((1, [1, 2, 3, 4]), (7, [2, 2, None, 5]))
        for year, value in enumerate(values, 2020)
    ]
    monthly_df = series.monthly_means(make_df(spark, "measurements", rows), ["ph"])
    expected = approx_six_decimals(
        "A", 7, sign * 8, 11.333333, sign * 2.079310, 0.037589, verdict, sign
    )
    assert trends.seasonal_trends(monthly_df, ["station_id"]).first() == expected


def test_two_sided_p_value_matches_erfc(spark):
    z_scores = [step / 8 for step in range(-80, 81)] + [40.0, 1e4]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(spark, two_sided_p_value, z_scores, "double") == approx(
        expected, abs=1e-14
    )


def test_number_parsing(spark):
    assert evaluate(spark, parse_number, VALID_NUMBERS + INVALID_NUMBERS) == [
        *map(float, VALID_NUMBERS),
        *[None] * len(INVALID_NUMBERS),
    ]


def test_timestamp_parsing_and_truncation(spark):
    cases = {
        "2021/3/14 2:30:00": datetime(2021, 3, 14, 2, 30),
        "1/2/2016 12:05:00 AM": datetime(2016, 1, 2, 0, 5),
        "01/02/2016 12:05:00 PM": datetime(2016, 1, 2, 12, 5),
        "12/31/2016 11:59:59 PM": datetime(2016, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2/30/2016 9:15:00 AM",
                "2016/1/2 3:04:60",
                "1/2/2016 3:04:05 pm",
                "2016/1/2 3:04:05\n",
            ]
        ),
    }
    assert evaluate(spark, parse_instrument_time, list(cases)) == list(cases.values())
    combined = evaluate(
        spark,
        lambda time: combine_date_time(F.lit("2024-03-10"), time),
        ["9:30:45", None],
    )
    assert combined == [datetime(2024, 3, 10, 9, 30), None]
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    with_microseconds = pre_epoch.replace(microsecond=999_999)
    assert evaluate(spark, whole_seconds, [with_microseconds], "timestamp_ntz") == [
        pre_epoch
    ]


def test_web_mercator_projection(spark):
    locations_df = station_locations(
        make_df(
            spark, "stations", [{"station_id": "A", "latitude": 30, "longitude": -88}]
        )
    )
    assert locations_df.select("x", "y").first() == approx_six_decimals(
        -9796115.189808, 3503549.843504
    )


def test_extreme_stations_include_low_and_high_values(spark):
    measurements_df = make_df(
        spark,
        "measurements",
        ({"station_id": f"S{value}", "ph": value} for value in (1, 9, 10, 11, 14)),
    )
    extremes_df = extreme_stations(
        measurements_df, make_df(spark, "stations", []), ["ph"], k=2
    )
    assert sorted(extremes_df.select("place", "station_id").collect()) == [
        (1, "S1"),
        (2, "S14"),
    ]


@pytest.fixture
def readings(spark):
    values = [
        ("A", 2020, 1),
        ("A", 2022, 2),
        ("A", 2023, 6),
        ("A", 2024, -999999),
        ("B", 2021, None),
    ]
    rows = (
        {
            "station_id": station,
            "sampled_at": datetime(year, 1, 1),
            "layer": "S",
            "ph": ph,
        }
        for station, year, ph in values
    )
    return make_df(spark, "measurements", rows)


@pytest.mark.parametrize(
    "aggregate, value",
    [("mean", 3), ("median", 2), ("min", 1), ("max", 6), ("std", 7**0.5), ("count", 3)],
)
def test_station_aggregates(readings, aggregate, value):
    result_df = station_aggregate(readings, "ph", aggregate)
    assert result_df.columns == ["station_id", f"ph_{aggregate}"]
    assert dict(result_df.collect()) == {
        "A": approx(value),
        "B": 0 if aggregate == "count" else None,
    }


def test_seasonal_series_for_single_and_pooled_stations(readings):
    def get_series_numbers(**options):
        return dict(
            series.seasonal_series(readings, "ph", **options)
            .select("year", "series_no")
            .collect()
        )

    assert get_series_numbers(station="B") == {2021: 1}
    assert get_series_numbers(pooled=True) == {
        2020: 1,
        2021: 2,
        2022: 3,
        2023: 4,
        2024: 5,
    }


def test_rejects_unknown_variable_aggregate_or_station(readings):
    with pytest.raises(ValueError, match="try one of salinity_psu"):
        station_aggregate(readings, "Salinity", "mean")
    with pytest.raises(ValueError, match="unknown variable"):
        series.seasonal_series(readings, "notes")
    with pytest.raises(ValueError, match="unknown aggregate"):
        station_aggregate(readings, "ph", "mode")
    with pytest.raises(ValueError, match="has no measurements"):
        series.seasonal_series(readings, "ph", station="a")


def test_pivot_map_preserves_all_keys(spark):
    df = spark.sql(
        "VALUES (1, map('PH', '7', 'a.b', 'x', 'rare', 'y')), (2, map('PH', '8', 'a.b', ''))"
    )
    df = df.toDF("ph", "extra")
    assert pivot_map(df, "extra").columns == ["ph", "PH (2)", "a.b", "rare"]
    assert pivot_map(df, "extra").collect() == [(1, "7", "x", "y"), (2, "8", "", None)]

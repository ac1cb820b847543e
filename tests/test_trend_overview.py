"""The trend overview shuffles monthly rows once for all variables and matches the per-variable trend results."""

from datetime import datetime

import pytest

from saltwedge.jobs.exploration import write_trend_overview
from saltwedge.operators import series, trends
from saltwedge.schemas import VARIABLES
from tests.support.plans import work_done
from tests.support.tables import assert_same_rows, make_df

MONTHS = [
    datetime(year, month, 1) for year in range(2010, 2020) for month in range(1, 13)
]
EDGE_CASE_ROWS = [
    {
        "station_id": station,
        "sampled_at": sampled_at,
        "ph": ph,
        "temp_c": sampled_at and float(sampled_at.year % 3),
    }
    for station in ("A", "A", "", None)
    for sampled_at, ph in zip(
        [*MONTHS[::12], None],
        [7.0, None, 7.5, float("nan"), -999999.0, 8.0, float("inf"), 0.0] * 2,
    )
]


def test_shuffles_one_row_per_station_month_regardless_of_variable_and_sample_count(
    spark, tmp_path
):
    rows = [
        {
            "station_id": station,
            "sampled_at": month.replace(day=day),
            **dict.fromkeys(VARIABLES, month.year + day / 10),
        }
        for station, days in (("pier", range(1, 29)), ("buoy", [1]))
        for month in MONTHS
        for day in days
    ]
    measurements_df = make_df(spark, "measurements", rows).coalesce(1)
    with work_done(spark) as metrics:
        store = write_trend_overview(
            measurements_df, make_df(spark, "stations", []), str(tmp_path)
        )
    assert store.read("trends").filter("trend = 'increasing'").count() == 2 * len(
        VARIABLES
    )
    assert metrics["rows_shuffled"] < 3 * 2 * len(MONTHS)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_overview_matches_per_variable_trends(spark, tmp_path, rows):
    measurements_df = make_df(spark, "measurements", rows).repartition(3)
    store = write_trend_overview(
        measurements_df, make_df(spark, "stations", []), str(tmp_path)
    )
    expected_df = trends.seasonal_trends(
        series.monthly_means(measurements_df), ["station_id", "variable"]
    )
    assert_same_rows(store.read("trends"), expected_df)
    month_counts = {
        (row.station_id, row.months)
        for row in store.read("trends").filter("variable = 'ph'").collect()
    }
    assert month_counts == {(row["station_id"], 5) for row in rows}

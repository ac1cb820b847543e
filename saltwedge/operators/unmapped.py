"""Profiling of survey columns that are not part of the fixed schema, such as wind speed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import parse_number
from saltwedge.operators.maps import top_k_by_median_deviation, value_ranges
from saltwedge.operators.series import monthly_means
from saltwedge.operators.station_stats import station_summary
from saltwedge.operators.trends import NO_TREND, seasonal_trends
from saltwedge.schemas import EXTRA_COLUMNS, MEASUREMENT_KEY
from saltwedge.skew.joins import prepare_lookup_table
from saltwedge.storage.scratch import materialise

_SERIES_KEY = ["column_name", "station_id"]


def profile_unmapped_columns(measurements: DataFrame) -> DataFrame:
    """Compute summary statistics, an ``is_extreme`` flag and a trend per unmapped column and station.

    Only numeric values are used. The columns are exploded into rows, so any number can be processed together.
    """
    readings = materialise(
        measurements.select(
            *MEASUREMENT_KEY, F.explode(EXTRA_COLUMNS).alias("column_name", "reading")
        )
        .withColumn("reading", parse_number("reading"))
        .filter("column_name != '' AND reading IS NOT NULL")
    )
    summary = materialise(
        station_summary(readings, ["reading"], _SERIES_KEY).drop("variable")
    )
    medians = summary.selectExpr(
        "column_name AS variable", "station_id", "median_value AS value"
    )
    extremes = top_k_by_median_deviation(
        medians, prepare_lookup_table(value_ranges(medians))
    )
    extremes = extremes.selectExpr(
        "variable AS column_name", "station_id", "true AS is_extreme"
    )
    trends = seasonal_trends(
        monthly_means(readings, ["reading"], _SERIES_KEY), _SERIES_KEY
    ).drop("variance", "z")
    return (
        summary.join(extremes, _SERIES_KEY, "left")
        .join(trends, _SERIES_KEY, "left")
        .fillna(
            {
                "is_extreme": False,
                "months": 0,
                "s": 0,
                "p_value": 1.0,
                "trend": NO_TREND,
            }
        )
    )

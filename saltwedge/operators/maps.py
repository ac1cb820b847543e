"""Data for station maps: projected positions, colour ranges, bounding boxes and outlier stations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.geo import web_mercator
from saltwedge.operators.frames import decode_missing
from saltwedge.operators.station_stats import station_aggregate, station_means
from saltwedge.schemas import VARIABLES
from saltwedge.skew.groups import top_k_per_key
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.medians import aggregate_with_medians
from saltwedge.storage.scratch import materialise

EXTREME_STATIONS = 5
# Padding on each side of the stations' bounding box, as a fraction of its width and height.
FRAME_PADDING = 0.03


class StationMap(NamedTuple):
    """Map data: ``table`` has one row per station, and ``extent`` one row with the colour range and bounding box."""

    table: DataFrame
    extent: DataFrame


def station_locations(stations: DataFrame) -> DataFrame:
    """Return each station's latitude, longitude and Web Mercator ``x`` and ``y``."""
    positions = decode_missing(
        stations.select("station_id", "latitude", "longitude"),
        ["latitude", "longitude"],
    )
    return positions.withColumns(web_mercator())


def padded_bounds(stations: DataFrame, padding: float = FRAME_PADDING) -> DataFrame:
    """Return one row with the padded bounding box of all stations with a valid position, even those without data."""
    bounds = (
        F.expr(
            f"{agg}({axis}) {sign} {padding}D * (max({axis}) - min({axis})) AS {axis}_{agg}"
        )
        for axis in "xy"
        for agg, sign in (("min", "-"), ("max", "+"))
    )
    return station_locations(stations).agg(*bounds)


def value_ranges(values: DataFrame) -> DataFrame:
    """Return the minimum, median and maximum station ``value`` per ``variable``."""
    min_max = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    ranges = aggregate_with_medians(
        values, ["variable"], {"median_value": "value"}, *min_max
    )
    return ranges.select("variable", "min_value", "median_value", "max_value")


def top_k_by_median_deviation(
    values: DataFrame, ranges: DataFrame, k: int = EXTREME_STATIONS
) -> DataFrame:
    """Return the top ``k`` stations per ``variable`` by absolute deviation of ``value`` from the median."""
    medians = ranges.selectExpr("variable", "median_value AS typical_value")
    deviations = values.join(medians, "variable").selectExpr(
        "*", "round(abs(value - typical_value), 9) AS abs_dev"
    )
    return top_k_per_key(deviations, ["variable"], [F.desc("abs_dev"), "station_id"], k)


def extreme_stations(
    measurements: DataFrame,
    stations: DataFrame,
    variables: Sequence[str] = VARIABLES,
    k: int = EXTREME_STATIONS,
) -> DataFrame:
    """Return the stations with the most extreme means per variable, with coordinates if ``listed`` in ``stations``."""
    means = materialise(station_means(measurements, variables))
    locations = station_locations(stations).withColumn("listed", F.lit(True))
    # Safe to broadcast: there is one row per requested variable, regardless of input size.
    ranges = F.broadcast(value_ranges(means))
    return null_safe_join(
        top_k_by_median_deviation(means, ranges, k), locations, ["station_id"], "left"
    ).selectExpr(
        "variable",
        "place",
        "station_id",
        "value AS mean_value",
        "typical_value",
        "abs_dev",
        "listed IS NOT NULL AS listed",
        "latitude",
        "longitude",
    )


def _build_extent(
    ranges: DataFrame, stations: DataFrame, variables: Sequence[str]
) -> DataFrame:
    bounds = padded_bounds(stations)
    variable_bounds = bounds.withColumn("variable", F.explode(F.lit(list(variables))))
    return variable_bounds.join(F.broadcast(ranges), "variable", "left").select(
        *ranges.columns, *bounds.columns
    )


def map_extent(
    measurements: DataFrame, stations: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the range of station means per variable, with the bounding box shared by all maps."""
    return _build_extent(
        value_ranges(materialise(station_means(measurements, variables))),
        stations,
        variables,
    )


def station_map(
    measurements: DataFrame, stations: DataFrame, variable: str, aggregate: str
) -> StationMap:
    """Build map data for one aggregate of a variable at each station's position, flagging the most extreme values.

    Stations with measurements but no row in ``stations`` are included in the ranking but cannot be plotted.
    """
    value_col = f"{variable}_{aggregate}"
    aggregated = station_aggregate(measurements, variable, aggregate).withColumnRenamed(
        value_col, "value"
    )
    values = materialise(
        aggregated.filter("value IS NOT NULL").withColumn("variable", F.lit(variable))
    )
    ranges = F.broadcast(value_ranges(values))
    table = (
        station_locations(stations)
        .join(values, "station_id", "left")
        .join(
            top_k_by_median_deviation(values, ranges).select("station_id", "place"),
            "station_id",
            "left",
        )
        .select(
            "station_id",
            "x",
            "y",
            F.col("value").alias(value_col),
            F.isnotnull("place").alias("is_extreme"),
        )
    )
    return StationMap(table, _build_extent(ranges, stations, [variable]))

"""Exploratory analyses of the warehouse, each publishing several tables in a single commit."""

from pyspark.sql import DataFrame

from saltwedge.jobs.publishing import publish
from saltwedge.operators import series, trends
from saltwedge.operators.maps import station_map
from saltwedge.storage.store import Store


def write_station_map(
    measurements: DataFrame,
    stations: DataFrame,
    location: str,
    variable: str,
    aggregate: str = "mean",
) -> Store:
    """Publish ``station_map`` and ``map_extent``, which holds the map's value range and padded bounding box."""
    map_df, extent_df = station_map(measurements, stations, variable, aggregate)
    return publish(location, station_map=map_df, map_extent=extent_df)


def write_trends(
    measurements: DataFrame,
    location: str,
    variable: str,
    station: str | None = None,
    pooled: bool = False,
) -> Store:
    """Publish one variable's ``trends`` and ``month_matrix``: per station, for a single station, or ``pooled``."""
    group_keys = series.POOLED if pooled else series.BY_STATION
    readings = series.select_readings(measurements, variable, station)
    trend_results = trends.seasonal_trends(
        series.monthly_means(readings, ["reading"], group_keys), group_keys
    )
    return publish(
        location,
        trends=trend_results,
        month_matrix=series.month_matrix(readings, "reading", group_keys),
    )


def write_trend_overview(
    measurements: DataFrame, stations: DataFrame, location: str
) -> Store:
    """Publish the ``trends`` of every station and variable, and the ``trend_overview`` by station type."""
    monthly = series.monthly_means(measurements, gathered=True)
    trend_results = trends.seasonal_trends(
        monthly, ["station_id", "variable"], gathered=True
    )
    with Store(measurements.sparkSession, location).transaction() as store:
        store.replace(
            "trend_overview",
            trends.trend_overview(store.replace("trends", trend_results), stations),
        )
    return store

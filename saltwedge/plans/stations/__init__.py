"""Statistics, maps, trends and models over ``measurements`` and ``stations``.

Single-variable queries use dissolved organic carbon; the underlying operators accept any variable.
"""

from pyspark.sql import DataFrame, SparkSession

from saltwedge.figures import stations as figures
from saltwedge.jobs import exploration, models
from saltwedge.operators import clipping, maps, positions, series, station_stats, trends
from saltwedge.sources.tables import read_table
from saltwedge.storage.scratch import scratch_folder

ORGANIC_CARBON_COLUMN = "npoc_ppm"


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _read_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_measurements(spark, data_dir), read_table(spark, data_dir, "stations")


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median, range and spread per station and variable."""
    return station_stats.station_summary(_read_measurements(spark, data_dir))


def approx_station_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and typical range per station and variable using approximate quantiles."""
    return station_stats.approx_station_quantiles(_read_measurements(spark, data_dir))


def variable_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per variable and year."""
    return station_stats.variable_completeness(_read_measurements(spark, data_dir))


def approx_sampling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations, cruises and samples per variable."""
    return station_stats.approx_sampling_coverage(_read_measurements(spark, data_dir))


def clip_station_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station means after clipping outliers such as spikes and data entry errors."""
    return clipping.clip_station_outliers(
        _read_measurements(spark, data_dir), ORGANIC_CARBON_COLUMN
    )


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations in web map coordinates."""
    return maps.station_locations(read_table(spark, data_dir, "stations"))


def station_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for a map of station medians and return the mapped stations."""
    output_dir = scratch_folder(spark, "station-map")
    store = exploration.write_station_map(
        *_read_warehouse_tables(spark, data_dir),
        output_dir,
        ORGANIC_CARBON_COLUMN,
        "median"
    )
    return store.read("station_map")


def extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five stations that deviate most from the typical station for each variable."""
    return maps.extreme_stations(*_read_warehouse_tables(spark, data_dir))


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the colour range and bounding box of each variable's map."""
    return maps.map_extent(*_read_warehouse_tables(spark, data_dir))


def sample_position_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offsets between each station's mapped position and its actual sampling positions."""
    return positions.sample_position_offsets(*_read_warehouse_tables(spark, data_dir))


def match_unknown_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each measurement with an unknown station ID to its most likely station."""
    return positions.match_unknown_stations(*_read_warehouse_tables(spark, data_dir))


def group_nearby_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations with near-identical positions so that their time series can be pooled."""
    return positions.group_nearby_stations(read_table(spark, data_dir, "stations"))


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means per station and variable."""
    return series.monthly_means(_read_measurements(spark, data_dir))


def month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's monthly means into a year-by-month matrix."""
    return series.month_matrix(
        _read_measurements(spark, data_dir), ORGANIC_CARBON_COLUMN
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each station's seasonal cycle from its monthly means to reveal unusual periods."""
    return series.monthly_anomalies(
        _read_measurements(spark, data_dir), ORGANIC_CARBON_COLUMN
    )


def seasonal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's observations by day of year, with one series per year."""
    return series.seasonal_series(
        _read_measurements(spark, data_dir), ORGANIC_CARBON_COLUMN
    )


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-station trend tests and their input monthly means, and return the test results."""
    output_dir = scratch_folder(spark, "station-trends")
    return exploration.write_trends(
        _read_measurements(spark, data_dir), output_dir, ORGANIC_CARBON_COLUMN
    ).read("trends")


def pooled_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's trend, pooled across all stations."""
    monthly = series.monthly_means(
        _read_measurements(spark, data_dir), by=series.POOLED
    )
    return trends.seasonal_trends(monthly, ["variable"])


def trend_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trends per station and variable, and return a summary by station type."""
    store = exploration.write_trend_overview(
        *_read_warehouse_tables(spark, data_dir), scratch_folder(spark, "trends")
    )
    return store.read("trend_overview")


def approx_raw_seasonal_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's annual trend slope from raw observations instead of monthly means."""
    return trends.approx_raw_seasonal_slope(
        _read_measurements(spark, data_dir), ORGANIC_CARBON_COLUMN
    )


def predict_missing_npoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict organic carbon from salinity and temperature, write the estimates and error, and return the estimates."""
    store = models.write_estimates(
        _read_measurements(spark, data_dir),
        scratch_folder(spark, "estimates"),
        ORGANIC_CARBON_COLUMN,
    )
    return store.read("estimates")


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four water types, write the cluster sizes and centroids, and return the assignments."""
    store = models.write_water_types(
        _read_measurements(spark, data_dir), scratch_folder(spark, "water-types")
    )
    return store.read("station_clusters")


def render_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a map of station medians and return the output file listing."""
    output_dir = scratch_folder(spark, "map-figures")
    return figures.render_station_map(
        *_read_warehouse_tables(spark, data_dir),
        output_dir,
        ORGANIC_CARBON_COLUMN,
        "median"
    )


def render_seasonal_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a seasonality and trend figure per station and return the output file listing."""
    output_dir = scratch_folder(spark, "seasonal-figures")
    return figures.render_seasonal_figures(
        _read_measurements(spark, data_dir), output_dir, ORGANIC_CARBON_COLUMN
    )

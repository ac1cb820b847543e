"""Station maps and per-station seasonal plots built from warehouse tables."""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.figures.canvas import figure_file_name, save_figures
from saltwedge.figures.svg import PLOT_HEIGHT, PLOT_WIDTH
from saltwedge.functions.values import quoted
from saltwedge.operators.maps import FRAME_PADDING, station_map
from saltwedge.operators.series import (
    select_dated_values,
    monthly_means,
    select_readings,
)
from saltwedge.operators.trends import seasonal_trends
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.ordering import with_row_index, with_exclusive_prefix_sum
from saltwedge.storage.filesystem import qualify_path
from saltwedge.storage.scratch import materialise

POOLED_NAME = "all stations"
TILE_STATIONS = 200

_TILE_KEY = ["tile_column", "tile_row"]


def render_station_map(
    measurements: DataFrame,
    stations: DataFrame,
    output_dir: str,
    variable: str,
    aggregate: str = "mean",
    tile_stations: int = TILE_STATIONS,
) -> DataFrame:
    """Render a station map shaded by an aggregate. Outliers are labelled and stations without data are hollow.

    The map is split into tiles of at most ``tile_stations`` neighbouring stations, with one figure per tile and
    a shared colour scale. Every station with valid coordinates gets its own mark.
    """
    station_stats, extent = station_map(measurements, stations, variable, aggregate)
    min_value, max_value = extent.select("min_value", "max_value").first()
    value_range = (max_value - min_value or 1) if min_value is not None else None
    points = station_stats.filter("x IS NOT NULL").select(
        F.lit(1).alias("panel"),
        F.expr("x / 1000 AS x"),
        F.expr("y / 1000 AS y"),
        ((F.col(quoted(f"{variable}_{aggregate}")) - min_value) / value_range).alias(
            "shade"
        ),
        F.expr("IF(is_extreme, station_id, NULL) AS label"),
        F.col("station_id").alias("name"),
    )
    points = _assign_tiles(materialise(points), tile_stations)

    # Kilometres per pixel, equal along both axes so that the map is not distorted.
    scale = f"greatest((max(x) - min(x)) / {PLOT_WIDTH}, (max(y) - min(y)) / {PLOT_HEIGHT}, 1e-4)"
    axis_limits = (
        F.expr(
            f"(min({axis}) + max({axis})) / 2 {sign} {scale} * {pixels * (0.5 + FRAME_PADDING)} AS {axis}_{bound}"
        )
        for axis, pixels in (("x", PLOT_WIDTH), ("y", PLOT_HEIGHT))
        for bound, sign in (("min", "-"), ("max", "+"))
    )
    min_label, max_label = (
        F.format_number(F.lit(value).cast("double"), 3)
        for value in (min_value, max_value)
    )
    tile_suffix = F.format_string(", tile %d-%d", *_TILE_KEY)
    panel_cols = {
        "panel": F.lit(1),
        "title": F.concat(
            F.lit(f"{aggregate.capitalize()} of {variable} by station"), tile_suffix
        ),
        "note": F.concat(F.lit("From "), min_label, F.lit(" to "), max_label),
        "x_label": F.lit("Web Mercator easting (km)"),
        "y_label": F.lit("Web Mercator northing (km)"),
        "legend": F.array(
            F.struct(min_label, F.lit(0.0)), F.struct(max_label, F.lit(1.0))
        ),
        "figure_path": _figure_path(
            stations,
            output_dir,
            F.concat(F.lit(f"map {variable} {aggregate}"), tile_suffix),
        ),
    }
    return save_figures(
        points.groupBy(*_TILE_KEY).agg(*axis_limits).withColumns(panel_cols),
        points,
        _TILE_KEY,
    )


def _assign_tiles(points: DataFrame, tile_size: int) -> DataFrame:
    """Bucket points into equal-count columns from west to east, then split each into tiles from north to south."""
    column_size = tile_size * max(ceil(sqrt(points.count() / tile_size)), 1)
    bucketed = with_row_index(points, "rank", ["x", "name"]).withColumn(
        "tile_column", F.expr(f"rank DIV {column_size} + 1")
    )
    ranked = with_exclusive_prefix_sum(
        bucketed, "rank", F.lit(1), [F.desc("y"), "name"], by=["tile_column"]
    )
    return materialise(
        ranked.withColumn("tile_row", F.expr(f"rank DIV {tile_size} + 1"))
    )


def render_seasonal_figures(
    measurements: DataFrame,
    output_dir: str,
    variable: str,
    station: str | None = None,
    pooled: bool = False,
) -> DataFrame:
    """Plot observations by day of year, shaded by year and annotated with the trend, per station or ``pooled``."""
    measurements = select_readings(measurements, variable, station)
    if pooled:
        measurements = measurements.withColumn("station_id", F.lit(POOLED_NAME))
    monthly = materialise(monthly_means(measurements, ["reading"]))
    year_ranges = monthly.groupBy("station_id").agg(
        F.min("year").alias("since"), F.max("year").alias("until")
    )
    panels = (
        seasonal_trends(monthly, ["station_id"])
        .join(year_ranges, "station_id")
        .selectExpr(
            "station_id",
            "1 AS panel",
            """concat_ws(', ', 'Seasonal Mann-Kendall test: ' || trend, format_string('p = %.3f', p_value),
            format_number(slope, 3) || ' per year') AS note""",
            "'Day of the year' AS x_label",
            "slice(array((string(since), 0D), (string(until), 1D)), 1, IF(until > since, 2, 1)) AS legend",
            "0 AS x_min",
            "368 AS x_max",
        )
    )
    panels = panels.withColumns(
        {
            "title": F.concat(F.lit(f"{variable} at "), "station_id"),
            "y_label": F.lit(variable),
        }
    )
    points = null_safe_join(
        select_dated_values(measurements, ["reading"]), year_ranges, ["station_id"]
    ).selectExpr(
        "station_id",
        "1 AS panel",
        "day_of_year AS x",
        "reading AS y",
        "(year - since) / greatest(until - since, 1) AS shade",
    )
    path = _figure_path(measurements, output_dir, F.col("title"))
    return save_figures(panels.withColumn("figure_path", path), points, ["station_id"])


def _figure_path(df: DataFrame, output_dir: str, name: Column) -> Column:
    return F.concat(
        F.lit(qualify_path(df.sparkSession, output_dir) + "/"),
        figure_file_name(name, name),
    )

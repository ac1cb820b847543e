"""Build calendar time series from irregular observations. Undated rows are dropped, and layers are pooled.

A series has at most one monthly mean per calendar month, so its length does not grow with the sampling rate.
Window partitions over a station's months therefore stay bounded regardless of the station's row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.functions.times import calendar_parts
from saltwedge.operators.frames import (
    aggregate_variables,
    decode_missing,
    require_variable,
    variable_values,
)
from saltwedge.schemas import MEASUREMENT_KEY, VARIABLES
from saltwedge.skew.windows import Windows, apply_group_windows

BY_STATION = ("station_id",)
POOLED = ()


def filter_station(measurements: DataFrame, station: str | None) -> DataFrame:
    """Filter to one station, or return all rows for ``None``. Raises ``ValueError`` if the station has no rows."""
    if station is None:
        return measurements
    station_rows = measurements.filter(F.col("station_id") == station)
    if station_rows.isEmpty():
        raise ValueError(f"station {station!r} has no measurements")
    return station_rows


def select_readings(
    measurements: DataFrame, variable: str, station: str | None = None
) -> DataFrame:
    """Select the measurement key and the ``variable_values`` as ``reading``, optionally for one station."""
    reading = variable_values(measurements, variable).alias("reading")
    return filter_station(measurements, station).select(*MEASUREMENT_KEY, reading)


def select_dated_values(
    measurements: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, ``by`` columns, calendar parts and ``variables`` of dated rows, with missing values as null."""
    for variable in variables:
        require_variable(measurements, variable)
    dated = measurements.select(
        *dict.fromkeys([*MEASUREMENT_KEY, *by]), *variables
    ).filter("sampled_at IS NOT NULL")
    return decode_missing(dated, variables).withColumns(calendar_parts("sampled_at"))


def monthly_means(
    measurements: DataFrame,
    variables: Sequence[str] = VARIABLES,
    by: Sequence[str] = BY_STATION,
    *,
    gathered: bool = False,
) -> DataFrame:
    """Compute the count and mean of each variable for every month that has a value.

    With ``gathered``, the output is partitioned on ``by`` and omits the counts, ready for ``seasonal_trends``. Only
    the means are repartitioned, never the raw observations, so high-volume stations do not cause skew.
    """
    count_exprs = {} if gathered else {"value_count": "count({})"}
    means = aggregate_variables(
        select_dated_values(measurements, variables, by),
        [*by, "year", "month"],
        variables,
        gather_by=by if gathered else (),
        **count_exprs,
        mean_value="try_divide(sum(double({})), count({}))",
    )
    return means.filter("mean_value IS NOT NULL").select(
        *by, "variable", "year", "month", *count_exprs, "mean_value"
    )


def month_matrix(
    measurements: DataFrame, variable: str, by: Sequence[str] = BY_STATION
) -> DataFrame:
    """Pivot monthly means to one row per group and sampled year, with columns ``m01`` to ``m12``."""
    month_columns = (
        F.expr(f"avg(IF(month = {month}, {variable}, NULL)) AS m{month:02d}")
        for month in range(1, 13)
    )
    return (
        select_dated_values(measurements, [variable])
        .groupBy(*by, "year")
        .agg(*month_columns)
    )


def monthly_anomalies(measurements: DataFrame, variable: str) -> DataFrame:
    """Compute monthly deviations from the station's calendar-month average, and their 12-month rolling mean."""
    same_month_window = (
        Window.partitionBy("station_id").orderBy("month").rangeBetween(0, 0)
    )
    rolling_year_window = (
        Window.partitionBy("station_id")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-11, 0)
    )
    return (
        monthly_means(measurements, [variable])
        .drop("variable", "value_count")
        .withColumn("usual_value", F.avg("mean_value").over(same_month_window))
        .withColumn("anomaly", F.expr("mean_value - usual_value"))
        .withColumn("smoothed", F.avg("anomaly").over(rolling_year_window))
    )


def seasonal_series(
    measurements: DataFrame,
    variable: str,
    station: str | None = None,
    pooled: bool = False,
) -> DataFrame:
    """Number observations by year (``series_no``) and within each year (``point_no``).

    Numbering is per station, or across all rows with ``pooled``. Pass ``station`` to include only that station.
    """

    def number_observations(rows: DataFrame, windows: Windows) -> DataFrame:
        rows = windows.within("year").running_count(rows, "point_no", F.lit(True))
        return windows.running_count(rows, "series_no", F.expr("point_no = 1"))

    rows = select_dated_values(filter_station(measurements, station), [variable])
    numbered = apply_group_windows(
        rows.withColumn("pool", F.lit("all") if pooled else F.col("station_id")),
        ["pool"],
        number_observations,
        order=["sampled_at", "layer", "station_id"],
    )
    return numbered.selectExpr(
        *MEASUREMENT_KEY,
        "year",
        "month",
        "day_of_year",
        "int(series_no) AS series_no",
        "point_no",
        variable,
    )

"""Statistics per station and variable. All layers and undated rows are included unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import SENTINEL
from saltwedge.operators.frames import (
    aggregate_variables,
    decode_missing,
    per_variable_columns,
    unpivot_variables,
    variable_values,
)
from saltwedge.schemas import VARIABLES
from saltwedge.skew.medians import aggregate_with_medians

# Maps each supported aggregate to its Spark function. The median is computed separately.
_AGGREGATE_FUNCTIONS = {
    "mean": "avg",
    "min": "min",
    "max": "max",
    "std": "stddev_samp",
    "count": "count",
}
AGGREGATES = ("median", *_AGGREGATE_FUNCTIONS)

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 400
# HyperLogLog distinct counts use 2 ** 14 buckets, for a standard error of 0.8%.
_DISTINCT_BUCKET_BITS = 14


def station_aggregate(
    measurements: DataFrame, variable: str, aggregate: str
) -> DataFrame:
    """Apply one of ``AGGREGATES`` to the ``variable_values`` of each station, as ``<variable>_<aggregate>``."""
    if aggregate not in AGGREGATES:
        raise ValueError(
            f"unknown aggregate {aggregate!r}; try one of {', '.join(AGGREGATES)}"
        )
    readings = measurements.select(
        "station_id", variable_values(measurements, variable).alias("reading")
    )
    readings = decode_missing(readings, ["reading"])
    if aggregate == "median":
        aggregated = aggregate_with_medians(
            readings, ["station_id"], {"median": "reading"}
        )
    else:
        aggregated = readings.groupBy("station_id").agg(
            F.call_function(_AGGREGATE_FUNCTIONS[aggregate], "reading")
        )
    return aggregated.toDF("station_id", f"{variable}_{aggregate}")


def station_summary(
    measurements: DataFrame,
    variables: Sequence[str] = VARIABLES,
    group_cols: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Compute all ``AGGREGATES`` per station and variable, including combinations with no values."""
    wide_stats = aggregate_with_medians(
        decode_missing(measurements, variables),
        list(group_cols),
        {f"{variable}_median": variable for variable in variables},
        *per_variable_columns(
            variables,
            **{
                name: function + "({})"
                for name, function in _AGGREGATE_FUNCTIONS.items()
            },
        ),
    )
    stat_templates = {
        f"{name}_value": "{}_" + name
        for name in ("mean", "median", "min", "max", "std")
    }
    return unpivot_variables(
        wide_stats, group_cols, variables, value_count="{}_count", **stat_templates
    )


def station_means(
    measurements: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Compute the mean ``value`` per station and variable, dropping null means."""
    decoded = decode_missing(measurements, variables)
    return aggregate_variables(
        decoded, ["station_id"], variables, value="avg({})"
    ).filter("value IS NOT NULL")


def approx_station_quantiles(
    measurements: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles per station and variable using mergeable sketches."""
    quantiles = aggregate_variables(
        decode_missing(measurements, variables),
        ["station_id"],
        variables,
        value_count="count({})",
        cuts=f"percentile_approx({{}}, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})",
    )
    return quantiles.filter("value_count > 0").selectExpr(
        "station_id",
        "variable",
        "value_count",
        "cuts[0] AS p10",
        "cuts[1] AS p50",
        "cuts[2] AS p90",
    )


def variable_completeness(
    measurements: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Count measured, sentinel and null values per variable and year. Undated rows have a null year."""
    is_finite_sql = "abs({}) < double('inf')"
    station_counts = measurements.groupBy(
        F.year("sampled_at").alias("year"), "station_id"
    ).agg(
        F.count("*").alias("rows"),
        *per_variable_columns(
            variables,
            finite=f"count_if({is_finite_sql})",
            sentinel=f"count_if({{}} = {SENTINEL})",
        ),
    )
    yearly_counts = station_counts.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        *per_variable_columns(
            variables,
            present="sum({}_finite - {}_sentinel)",
            sentinel="sum({}_sentinel)",
            stations="count_if({}_finite > {}_sentinel)",
        ),
    )
    counts = unpivot_variables(
        yearly_counts,
        ["year", "row_count"],
        variables,
        present_count="{}_present",
        sentinel_count="{}_sentinel",
        stations_measured="{}_stations",
    )
    return counts.selectExpr(
        "variable",
        "year",
        "row_count",
        "present_count",
        "sentinel_count",
        "row_count - present_count - sentinel_count AS null_count",
        "present_count / row_count AS present_share",
        "stations_measured",
    )


def approx_sampling_coverage(
    measurements: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Estimate distinct station, cruise and sample counts for each variable, per year and for 'all' years.

    The table is scanned once: the overall counts come from merging the yearly HyperLogLog sketches.
    """
    id_cols = {
        "station_count": "station_id",
        "cruise_count": "cruise_id",
        "sample_count": "unique_id",
    }
    dated = decode_missing(
        measurements.filter("sampled_at IS NOT NULL"), [*variables, *id_cols.values()]
    )
    hashed = dated.selectExpr(
        "year(sampled_at) AS year",
        *variables,
        *(
            f"IF({id_col} IS NULL, NULL, xxhash64({id_col})) AS {id_col}"
            for id_col in id_cols.values()
        ),
    )
    sketch_templates = {
        name: f"hll_sketch_agg(IF({{}} IS NULL, NULL, {id_col}), {_DISTINCT_BUCKET_BITS})"
        for name, id_col in id_cols.items()
    }
    return (
        aggregate_variables(
            hashed, ["year"], variables, value_count="count({})", **sketch_templates
        )
        .filter("value_count > 0")
        .withColumn("period", F.expr("explode(array(string(year), 'all'))"))
        .groupBy("variable", "period")
        .agg(
            F.sum("value_count").alias("value_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )

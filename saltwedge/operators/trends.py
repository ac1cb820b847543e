"""Long-term trends: the seasonal Mann-Kendall test (Hirsch, Slack and Smith, 1982) and Sen's slope (1968).

Both compare values of the same calendar month in different years, so the seasonal cycle cancels out.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.stats import sorted_median_sql, two_sided_p_value
from saltwedge.operators.frames import decode_missing
from saltwedge.operators.series import select_dated_values
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.medians import aggregate_with_medians
from saltwedge.skew.partitions import fan_out

SIGNIFICANCE_LEVEL = 0.05
INCREASING = "increasing"
DECREASING = "decreasing"
NO_TREND = "no trend"

_SEASONS_SQL = "transform(array_distinct(means.month), month -> filter(means, mean -> mean.month = month))"
_SORTED_SLOPES_SQL = """sort_array(flatten(transform(seasons, season -> flatten(
    transform(season, (later, place) -> transform(slice(season, 1, place), earlier ->
        (later.value - earlier.value) / (later.year - earlier.year)))))))"""
# n(n-1)(2n+5) minus t(t-1)(2t+5) per group of t ties, accumulated as one term per monthly mean.
_VARIANCE_SQL = """aggregate(seasons, 0L, (total, season) -> aggregate(
    transform(season, mean -> size(filter(season, other -> other.value = mean.value))),
    total,
    (so_far, ties) -> so_far + (size(season) - 1L) * (2 * size(season) + 5) - (ties - 1L) * (2 * ties + 5)
)) / 18"""

# Number of evenly spaced quantiles used to summarise a distribution, for a rank error of at most 0.5%.
_SUMMARY_POINTS = 100
_SKETCH_ACCURACY = 2000


def seasonal_trends(
    monthly: DataFrame,
    group_cols: Sequence[str],
    alpha: float = SIGNIFICANCE_LEVEL,
    *,
    gathered: bool = False,
) -> DataFrame:
    """Test each series from ``monthly_means`` for a trend and compute its slope in units per year.

    A series has at most twelve means per year, regardless of the number of observations. It therefore fits
    in one array, where years are compared without a self-join. Set ``gathered`` to skip the shuffle when
    ``monthly_means`` has already partitioned the input by series.
    """
    # Round so that floating-point summation order does not affect ties.
    mean_struct_sql = "struct(month, year, round(mean_value, 9) AS value)"
    series_stats = (
        (fan_out(monthly, *group_cols) if group_cols and not gathered else monthly)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS months"),
            F.expr(f"sort_array(collect_list({mean_struct_sql})) AS means"),
        )
        .selectExpr(*group_cols, "months", f"{_SEASONS_SQL} AS seasons")
        .selectExpr(
            *group_cols,
            "months",
            f"{_SORTED_SLOPES_SQL} AS slopes",
            f"{_VARIANCE_SQL} AS variance",
        )
        .selectExpr(
            *group_cols,
            "months",
            "aggregate(slopes, 0L, (s, slope) -> s + bigint(sign(slope))) AS s",
            "variance",
            f"{sorted_median_sql('slopes')} AS slope",
        )
        .withColumn("z", F.expr("IF(s = 0, 0, (s - sign(s)) / sqrt(variance))"))
        .withColumn("p_value", two_sided_p_value("z"))
    )
    trend = (
        F.when(F.col("p_value") >= alpha, NO_TREND)
        .when(F.expr("z > 0"), INCREASING)
        .otherwise(DECREASING)
    )
    return series_stats.select(
        *group_cols,
        "months",
        "s",
        "variance",
        "z",
        "p_value",
        trend.alias("trend"),
        "slope",
    )


def trend_overview(trends: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the ``seasonal_trends`` labels and compute the median slope per variable and station type."""
    station_types = decode_missing(
        stations.select("station_id", "station_type"), ["station_type"]
    )
    tested_series = null_safe_join(
        trends.where("slope IS NOT NULL"), station_types, ["station_id"], "left"
    )
    trend_labels = {
        "increasing": INCREASING,
        "decreasing": DECREASING,
        "no_trend": NO_TREND,
    }
    return aggregate_with_medians(
        tested_series.fillna({"station_type": "unknown"}),
        ["variable", "station_type"],
        {"median_slope": "slope"},
        F.count("*").alias("tested"),
        *(
            F.count_if(F.col("trend") == label).alias(name)
            for name, label in trend_labels.items()
        ),
    )


def approx_raw_seasonal_slope(measurements: DataFrame, variable: str) -> DataFrame:
    """Estimate each station's median seasonal slope from raw observations, with a rank error under 2%.

    Observation pairs are never enumerated. Spark reduces each month of each year to at most
    ``_SUMMARY_POINTS`` quantiles, and the slopes between two such summaries are reduced in the same way.
    The three reductions and two sketches have a worst-case rank error of 3 * 0.5% + 2 * 0.05%.
    """
    probs = [(i + 0.5) / _SUMMARY_POINTS for i in range(_SUMMARY_POINTS)]
    quantiles_sql = f"percentile_approx(double({variable}), array({', '.join(map(str, probs))}), {_SKETCH_ACCURACY})"
    # A month with fewer values than summary points has repeated quantiles; select each value only once.
    length_sql = f"least(size, {_SUMMARY_POINTS})"
    summary_sql = f"transform(sequence(1, {length_sql}), n -> cuts[int((n - 0.5D) * {_SUMMARY_POINTS} / {length_sql})])"
    monthly_summaries = (
        select_dated_values(measurements, [variable])
        .where(F.isnotnull(variable))
        .groupBy("station_id", "month", "year")
        .agg(F.expr("count(*) AS size"), F.expr(f"{quantiles_sql} AS cuts"))
        .withColumn("summary", F.expr(summary_sql))
    )
    return (
        fan_out(monthly_summaries, "station_id")
        .groupBy("station_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month, year, size, summary))) AS months"
            )
        )
        .select(
            "station_id", "months.month", "months.year", "months.size", "months.summary"
        )
        .mapInPandas(
            _estimate_batch_slopes, "station_id string, pair_count bigint, slope double"
        )
        .where("pair_count > 0")
    )


def _estimate_batch_slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = batch.itertuples(index=False)
        yield pd.DataFrame(
            (station_id, *_median_slope(*monthly_arrays))
            for station_id, *monthly_arrays in rows
        )


def _median_slope(
    months: np.ndarray, years: np.ndarray, counts: np.ndarray, summaries: np.ndarray
) -> tuple:
    """Return one station's pair count and weighted median slope. Inputs must be sorted by month, then year."""
    years, counts = years.tolist(), counts.tolist()
    slopes, pair_counts = [], []
    for _, season_indices in groupby(range(len(months)), months.__getitem__):
        for earlier, later in combinations(season_indices, 2):
            diffs = np.subtract.outer(summaries[later], summaries[earlier]).ravel()
            if len(diffs) > _SUMMARY_POINTS:
                quantile_positions = (
                    (np.arange(_SUMMARY_POINTS) + 0.5) * len(diffs) / _SUMMARY_POINTS
                )
                diffs = np.sort(diffs)[quantile_positions.astype(int)]
            slopes.append(diffs / (years[later] - years[earlier]))
            pair_counts.append(counts[earlier] * counts[later])
    if not slopes:
        return 0, None

    lengths = [len(pair_slopes) for pair_slopes in slopes]
    all_slopes = np.concatenate(slopes)
    sort_order = all_slopes.argsort()
    cumulative_weights = np.repeat(np.array(pair_counts, float) / lengths, lengths)[
        sort_order
    ].cumsum()
    median_indices = [
        cumulative_weights.searchsorted(cumulative_weights[-1] / 2, side)
        for side in ("left", "right")
    ]
    return sum(pair_counts), all_slopes[sort_order[median_indices]].mean()

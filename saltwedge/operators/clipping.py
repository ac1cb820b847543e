"""Sigma clipping: per-station means computed by iteratively removing outliers until none remain."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import present
from saltwedge.operators.frames import require_variable, union_tables
from saltwedge.skew.groups import split_by_size
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.storage.scratch import materialise_with_counts

# A value must exceed the threshold by more than this, so floating-point error cannot clip one on the boundary.
_TOLERANCE = 1e-9
_RESULT_SCHEMA = "station_id string, rounds int, kept bigint, removed bigint, mean_value double, std_value double"


def clip_station_outliers(
    measurements: DataFrame, variable: str, sigmas: float = 3.0
) -> DataFrame:
    """Return each station's mean and standard deviation after sigma clipping.

    Each iteration removes all values more than ``sigmas`` sample standard deviations from the mean of the
    remaining values. ``rounds`` counts the iterations that removed at least one value.
    """
    require_variable(measurements, variable)
    if sigmas < 1:
        raise ValueError("sigmas must be at least 1, or every value could be removed")
    values = measurements.select(
        "station_id", present(variable).cast("double").alias("value")
    ).dropna()
    regular, oversized = split_by_size(values, ["station_id"])
    grouped = regular.groupBy("station_id").agg(F.collect_list("value").alias("values"))
    results = grouped.mapInPandas(partial(_clip_batches, sigmas=sigmas), _RESULT_SCHEMA)
    return (
        results
        if oversized is None
        else results.unionByName(_clip_distributed(oversized, sigmas))
    )


def _clip_batches(
    batches: Iterator[pd.DataFrame], sigmas: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        stations = zip(batch["station_id"], batch["values"])
        yield pd.DataFrame(
            (station, *_clip(values, sigmas)) for station, values in stations
        )


def _clip(values: np.ndarray, sigmas: float) -> tuple:
    inliers, iterations = values, 0
    while len(inliers) > 1:
        in_bounds = (
            np.abs(inliers - inliers.mean()) - sigmas * inliers.std(ddof=1)
            <= _TOLERANCE
        )
        if in_bounds.all():
            break
        inliers = inliers[in_bounds]
        iterations = iterations + 1
    return (
        iterations,
        len(inliers),
        len(values) - len(inliers),
        inliers.mean(),
        inliers.std(ddof=1) if len(inliers) > 1 else None,
    )


def _clip_distributed(values: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip stations that are too large for a single task, using one aggregation per iteration.

    The inliers always form an interval, so only its lower and upper bounds are passed between iterations.
    """
    converged = []
    inliers = values.withColumn("total", F.lit(None).cast("bigint"))
    threshold = f"({sigmas}D * std_value + {_TOLERANCE}D)"
    while True:
        stats = inliers.groupBy("station_id").agg(
            F.expr("count(*) AS kept"),
            F.expr("coalesce(max(total), count(*)) AS total"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS std_value"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        has_outlier = F.expr(
            f"(greatest(mean_value - low, high - mean_value) > {threshold}) <=> true"
        )
        stats, counts = materialise_with_counts(stats, unfinished=has_outlier)
        converged.append(
            stats.where(~has_outlier).withColumn("rounds", F.lit(len(converged)))
        )
        if not counts["unfinished"]:
            break
        bounds = stats.where(has_outlier).selectExpr(
            "station_id",
            "total",
            f"greatest(low, mean_value - {threshold}) AS low",
            f"least(high, mean_value + {threshold}) AS high",
        )
        inliers = null_safe_join(
            values, prepare_lookup_table(bounds), ["station_id"]
        ).where("value BETWEEN low AND high")
    return union_tables(converged).selectExpr(
        "station_id",
        "rounds",
        "kept",
        "total - kept AS removed",
        "mean_value",
        "std_value",
    )

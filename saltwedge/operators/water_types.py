"""Cluster stations into water types using k-means on their standardised long-term means."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.operators.frames import decode_missing, per_variable_columns
from saltwedge.skew.ordering import with_row_index
from saltwedge.storage.scratch import materialise

WATER_TYPE_VARIABLES = ("salinity_psu", "npoc_ppm", "tn_ppm")


def cluster_stations(
    measurements: DataFrame, variables: Sequence[str] = WATER_TYPE_VARIABLES, k: int = 4
) -> DataFrame:
    """Return the means and ``cluster`` (0 to ``k - 1``) of each station that has values for all variables.

    Lloyd's algorithm is initialised with quantile bands of the first variable, the estuary's natural gradient, so the
    result is deterministic and never worse than those bands. Each iteration is one aggregation into ``k`` centres.
    """
    by_station = decode_missing(measurements, variables).groupBy("station_id")
    means = materialise(
        by_station.agg(*(F.avg(name).alias(name) for name in variables)).dropna()
    )
    stats = means.agg(
        F.count("*").alias("stations"),
        *per_variable_columns(
            variables,
            mean="avg({})",
            std="IF(max({}) - min({}) > 1e-12, stddev_pop({}), NULL)",
        ),
    ).first()
    if not stats.stations:
        return means.withColumn("cluster", F.lit(0))

    scaled_features = {
        f"_{name}": (
            (F.col(name) - stats[f"{name}_mean"]) / std
            if (std := stats[f"{name}_std"])
            else F.lit(0.0)
        )
        for name in variables
    }
    points = materialise(
        _with_quantile_bands(means, variables[0], stats.stations, k).withColumns(
            scaled_features
        )
    )
    assignment = _run_kmeans(points, list(scaled_features), k)
    return points.select("station_id", *variables, assignment.alias("cluster"))


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's station count and centre, in the variables' original units."""
    variables = [
        name for name in clustered.columns if name not in ("station_id", "cluster")
    ]
    centre_exprs = (F.avg(name).alias(name) for name in variables)
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("stations"), *centre_exprs
    )


def _with_quantile_bands(
    means: DataFrame, variable: str, station_count: int, k: int
) -> DataFrame:
    """Add ``band``, equal to ``ntile(k) - 1`` ordered by the variable, without a single-partition sort."""
    ranked = with_row_index(means, "rank", [variable, "station_id"])
    band_ends = np.cumsum(
        [station_count // k + (band < station_count % k) for band in range(k)]
    )
    return ranked.withColumn(
        "band", F.expr(" + ".join(f"int(rank >= {end})" for end in band_ends))
    )


def _run_kmeans(points: DataFrame, features: list[str], k: int) -> Column:
    """Run Lloyd's algorithm to convergence and return the cluster assignment as a column expression."""
    assignment = F.col("band")
    centres, _ = _update_centres(points, features, assignment, assignment)
    while True:
        reseeded_centres = _reseed_empty_clusters(points, features, centres, k)
        new_assignment = _nearest_centre(features, reseeded_centres)["cluster"]
        new_centres, reassigned_count = _update_centres(
            points, features, assignment, new_assignment
        )
        if len(reseeded_centres) == len(centres) and not reassigned_count:
            return assignment
        assignment, centres = new_assignment, new_centres


def _update_centres(
    points: DataFrame, features: list[str], old: Column, new: Column
) -> tuple[dict[int, list], int]:
    """Return the centres for the ``new`` assignment and the number of points reassigned from ``old``."""
    cluster_stats = (
        points.select(*features, old.alias("before"), new.alias("after"))
        .groupBy("after")
        .agg(
            F.array(*map(F.avg, features)).alias("centre"),
            F.expr("count_if(before != after) AS moved"),
        )
        .collect()
    )
    return {row.after: row.centre for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    )


def _nearest_centre(features: list[str], centres: dict[int, list]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's ``cluster``."""

    def build_distance_sql(cluster: int) -> str:
        terms = (
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(features, centres[cluster])
        )
        return f"struct({' + '.join(terms)} AS distance, {cluster} AS cluster)"

    return F.expr(
        f"array_min(array({', '.join(map(build_distance_sql, sorted(centres)))}))"
    )


def _reseed_empty_clusters(
    points: DataFrame, features: list[str], centres: dict[int, list], k: int
) -> dict[int, list]:
    """Reseed each empty cluster at the point furthest from its nearest centre, unless all points lie on centres."""
    centres = dict(centres)
    for cluster in sorted(set(range(k)) - set(centres)):
        candidate = F.struct(
            _nearest_centre(features, centres)["distance"].alias("distance"), *features
        )
        distance, *furthest_point = points.agg(F.max(candidate)).first()[0]
        if distance < 1e-24:
            break
        centres[cluster] = furthest_point
    return centres

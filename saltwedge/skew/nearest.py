"""Exact nearest-neighbour search on the sphere that tolerates spatial skew.

Positions are binned into voxels in geocentric coordinates, so candidates are found with an equi-join and the
poles and antimeridian need no special handling. A probe is compared only with points in sparse voxels. Dense
voxels are subdivided, and the search descends only into those that could still contain the probe's nearest point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.geo import (
    EARTH_RADIUS_M,
    geocentric_coordinates,
    great_circle_m,
)
from saltwedge.operators.frames import union_tables
from saltwedge.skew.groups import max_group_rows, split_by_size
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.partitions import fan_out
from saltwedge.storage.scratch import materialise

VOXEL_KEY = ["cube_x", "cube_y", "cube_z"]

_MAX_VOXEL_POINTS = 128
# Distances are compared in whole millimetres, so points this much further away can still tie.
_TIE_MARGIN_M = 0.002
_MIN_VOXEL_SIZE_M = 1e-6


def assign_voxels(positions: DataFrame, voxel_size: float) -> DataFrame:
    """Add geocentric coordinates and a voxel key derived from ``latitude`` and ``longitude``."""
    return _with_voxel_key(positions.withColumns(geocentric_coordinates()), voxel_size)


def _with_voxel_key(points: DataFrame, voxel_size: float) -> DataFrame:
    return points.withColumns(
        {f"cube_{axis}": F.expr(f"floor({axis} / {voxel_size}D)") for axis in "xyz"}
    )


def explode_to_nearby_voxels(
    positions: DataFrame, voxel_size: float, radius: float
) -> DataFrame:
    """Explode each position into one row per voxel on the Earth's surface within ``radius`` of it."""
    search_radius = radius + _TIE_MARGIN_M
    probes = fan_out(positions, "latitude", "longitude").withColumns(
        geocentric_coordinates()
    )
    for axis in "xyz":
        range_sql = f"sequence(floor(({axis} - {search_radius}D) / {voxel_size}D), floor(({axis} + {search_radius}D) / {voxel_size}D))"
        probes = probes.withColumn(f"cube_{axis}", F.expr(f"explode({range_sql})"))
    centre_norm_sq = " + ".join(
        f"pow((cube_{axis} + 0.5D) * {voxel_size}D, 2)" for axis in "xyz"
    )
    on_surface = F.expr(
        f"abs(sqrt({centre_norm_sq}) - {EARTH_RADIUS_M}D) <= {voxel_size * math.sqrt(3) / 2 + _TIE_MARGIN_M}D"
    )
    return probes.filter(
        on_surface
        & (
            _distance_to_box(
                f"cube_{{}} * {voxel_size}D", f"(cube_{{}} + 1) * {voxel_size}D"
            )
            <= search_radius
        )
    )


def _distance_to_box(min_template: str, max_template: str) -> Column:
    """Return the Euclidean distance from ``x``, ``y``, ``z`` to a box, a lower bound on the great-circle distance."""
    deltas = (
        f"greatest({min_template.format(axis)} - {axis}, {axis} - {max_template.format(axis)}, 0)"
        for axis in "xyz"
    )
    return F.expr(f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})")


def nearest_points(
    probes: DataFrame,
    keys: Sequence[str],
    points: DataFrame,
    voxel_size: float,
    radius: float,
) -> DataFrame:
    """For each key, return the ``point_id`` and ``distance_m`` of the point nearest to any of its probes within ``radius``.

    ``probes`` must come from ``explode_to_nearby_voxels`` and ``points`` from ``assign_voxels``, with the same
    ``voxel_size``. Points must have distinct positions and are read repeatedly. Ties at millimetre precision
    are broken by the smallest ``point_id``.
    """
    limit = min(_MAX_VOXEL_POINTS, max_group_rows(points.sparkSession))
    candidates = []
    while True:
        sparse, dense = (
            split_by_size(points, VOXEL_KEY, limit=limit)
            if voxel_size > _MIN_VOXEL_SIZE_M
            else (points, None)
        )
        targets = sparse.select(
            *VOXEL_KEY, "point_id", F.struct("latitude", "longitude").alias("target")
        )
        candidates.append(
            null_safe_join(probes, targets, VOXEL_KEY).select(
                *keys, "point_id", _distance_to_target()
            )
        )
        if dense is None:
            break
        voxel_size /= 4
        points = materialise(_with_voxel_key(dense, voxel_size))
        probes = _refine_probe_voxels(probes, keys, points, radius)

    best_match = F.expr(
        "min(struct(round(distance_m, 3), point_id, distance_m)) AS best"
    )
    nearest = (
        union_tables(candidates)
        .filter(F.col("distance_m") <= radius)
        .groupBy(*keys)
        .agg(best_match)
    )
    return nearest.select(*keys, "best.point_id", "best.distance_m")


def _distance_to_target() -> Column:
    return great_circle_m(
        "latitude", "longitude", "target.latitude", "target.longitude"
    ).alias("distance_m")


def _refine_probe_voxels(
    probes: DataFrame, keys: Sequence[str], points: DataFrame, radius: float
) -> DataFrame:
    """Assign probes to the quarter-size child voxels of ``points``, pruning voxels further away than a known point."""
    children = points.groupBy(*VOXEL_KEY).agg(
        F.min(F.struct("latitude", "longitude")).alias("target"),
        *(
            F.expr(f"{agg_name}({axis}) AS {axis}_{agg_name}")
            for axis in "xyz"
            for agg_name in ("min", "max")
        ),
    )
    children = children.withColumn("part", F.struct(*VOXEL_KEY)).withColumns(
        {axis: F.shiftright(axis, 2) for axis in VOXEL_KEY}
    )
    candidates = null_safe_join(probes, children, VOXEL_KEY).select(
        *(name for name in probes.columns if name not in VOXEL_KEY),
        "part.*",
        _distance_to_target(),
        _distance_to_box("{}_min", "{}_max").alias("gap"),
    )
    upper_bounds = candidates.groupBy(*keys).agg(
        F.least(F.min("distance_m"), F.lit(radius)).alias("bound")
    )
    within_bounds = null_safe_join(candidates, upper_bounds, keys).filter(
        f"gap <= bound + {_TIE_MARGIN_M}D"
    )
    return materialise(within_bounds.select(*probes.columns))

"""Resolve station positions, measure sample offsets, match unknown station IDs and cluster stations into sites."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.geo import EARTH_RADIUS_M, great_circle_m, is_valid_position
from saltwedge.functions.labels import base_name
from saltwedge.functions.values import strip
from saltwedge.schemas import MEASUREMENT_KEY, STATION_KEY
from saltwedge.skew.components import connected_components
from saltwedge.skew.groups import first_per_key, split_by_size
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.skew.medians import aggregate_with_medians
from saltwedge.skew.nearest import (
    VOXEL_KEY,
    explode_to_nearby_voxels,
    assign_voxels,
    nearest_points,
)
from saltwedge.storage.scratch import materialise

POSITION_COLUMNS = ["latitude", "longitude"]


def resolve_station_positions(stations: DataFrame, log_records: DataFrame) -> DataFrame:
    """Resolve the position of each station that is in ``stations`` or has ``visits`` (valid logged positions).

    ``outcome`` is 'kept' if the stored position is valid, regardless of the logs. Otherwise the first visit, ordered
    by file and record, supplies both coordinates and ``log_file``, and the outcome is 'filled' for an existing
    station or 'added' for a new one. Stations with neither a valid position nor a visit are 'unplaced'.
    """
    visits = log_records.filter(F.isnotnull("station_code") & is_valid_position())
    visits = materialise(
        visits.select(
            strip("station_code").alias("station_id"),
            "raw_file",
            "record_no",
            *POSITION_COLUMNS,
        )
    )
    visit_counts = visits.groupBy(*STATION_KEY).agg(F.count("*").alias("visits"))
    first_visits = first_per_key(visits, STATION_KEY, ["raw_file", "record_no"]).join(
        visit_counts, STATION_KEY
    )
    position = F.when(is_valid_position(), F.struct(*POSITION_COLUMNS)).alias("stored")
    joined = stations.select(
        *STATION_KEY, position, F.lit(True).alias("is_listed")
    ).join(first_visits, STATION_KEY, "full")
    outcome = F.when(F.isnull("is_listed"), "added").when(F.isnotnull("stored"), "kept")
    return joined.select(
        *STATION_KEY,
        *(F.coalesce(f"stored.{name}", name).alias(name) for name in POSITION_COLUMNS),
        outcome.when(F.isnotnull("visits"), "filled")
        .otherwise("unplaced")
        .alias("outcome"),
        F.expr("nvl(visits, 0) AS visits"),
        F.when(F.isnull("stored"), F.col("raw_file")).alias("log_file"),
    )


def build_station_upserts(
    resolved_positions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build station table rows for 'added' and 'filled' stations. Added ones use their log as ``source_file``."""
    updates = resolved_positions.filter("log_file IS NOT NULL")
    upserts = null_safe_join(
        updates, stations.drop(*POSITION_COLUMNS), STATION_KEY, "left"
    )
    source_file = F.when(F.col("outcome") == "added", base_name("log_file")).otherwise(
        F.col("source_file")
    )
    return upserts.withColumn("source_file", source_file).select(*stations.columns)


def sample_position_offsets(
    measurements: DataFrame, stations: DataFrame, threshold_m: float = 500
) -> DataFrame:
    """Summarise the distances between each station's stored position and the positions of its samples."""
    positions = stations.filter(is_valid_position()).select(
        "station_id", F.struct(*POSITION_COLUMNS).alias("mapped")
    )
    offset = great_circle_m(*POSITION_COLUMNS, "mapped.latitude", "mapped.longitude")
    regular, skewed = split_by_size(
        measurements.filter(is_valid_position()), ["station_id"]
    )
    samples = null_safe_join(regular, positions, ["station_id"])
    if skewed is not None:
        # Few stations are hot keys, so join their positions as a lookup table to avoid shuffling their samples.
        lookup = prepare_lookup_table(
            null_safe_join(
                positions,
                skewed.select("station_id").distinct(),
                ["station_id"],
                "left_semi",
            )
        )
        samples = samples.unionByName(null_safe_join(skewed, lookup, ["station_id"]))
    return aggregate_with_medians(
        samples.withColumn("offset_m", offset),
        ["station_id"],
        {"median_offset_m": "offset_m"},
        F.count("*").alias("samples"),
        F.max("offset_m").alias("max_offset_m"),
        F.count_if(F.col("offset_m") > threshold_m).alias("far_samples"),
    ).select("station_id", "samples", "median_offset_m", "max_offset_m", "far_samples")


def match_unknown_stations(
    measurements: DataFrame, stations: DataFrame, radius_m: float = 5000
) -> DataFrame:
    """Find the nearest station within ``radius_m`` for each measurement whose station ID is not in ``stations``."""
    voxel_size = 2.0 * radius_m
    sample_positions = measurements.select(*MEASUREMENT_KEY, *POSITION_COLUMNS)
    unknown = materialise(
        null_safe_join(
            sample_positions, stations.select("station_id"), ["station_id"], "left_anti"
        )
    )
    known = (
        stations.filter(is_valid_position())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("station_id").alias("point_id"))
    )
    probes = explode_to_nearby_voxels(
        unknown.filter(is_valid_position()).select(*POSITION_COLUMNS).distinct(),
        voxel_size,
        radius_m,
    )
    nearest = nearest_points(
        probes,
        POSITION_COLUMNS,
        materialise(assign_voxels(known, voxel_size)),
        voxel_size,
        radius_m,
    )
    matched = null_safe_join(unknown, nearest, POSITION_COLUMNS, "left")
    return matched.selectExpr(
        *MEASUREMENT_KEY, "point_id AS nearest_station_id", "distance_m"
    )


def group_nearby_stations(stations: DataFrame, radius_m: float = 100) -> DataFrame:
    """Group stations into sites by single-linkage clustering, linking stations at most ``radius_m`` apart.

    Voxels are small enough that all stations in one are linked. This reduces the problem to a graph of voxels,
    regardless of station density, with an edge between two voxels if their closest pair of stations is linked.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    voxel_size = 0.999 * chord / math.sqrt(3)
    voxel_id = F.concat_ws(" ", *VOXEL_KEY)
    valid = stations.filter(is_valid_position()).select("station_id", *POSITION_COLUMNS)
    station_voxels = materialise(
        assign_voxels(valid, voxel_size).withColumn("node", voxel_id)
    )

    positions = station_voxels.drop("station_id").distinct()
    probes = explode_to_nearby_voxels(
        positions.select("node", *POSITION_COLUMNS), voxel_size, radius_m
    ).withColumn("other", voxel_id)
    points = positions.withColumnRenamed("node", "point_id")
    edges = nearest_points(
        probes.filter("node < other"), ["node", "other"], points, voxel_size, radius_m
    )

    members = null_safe_join(
        station_voxels, connected_components(edges), ["node"], "left"
    )
    members = materialise(
        members.selectExpr("station_id", "coalesce(component, node) AS site")
    )
    sites = members.groupBy("site").agg(
        F.min("station_id").alias("site_id"), F.count("*").alias("site_size")
    )
    invalid = stations.filter(~is_valid_position().eqNullSafe(True))
    singletons = invalid.selectExpr(
        "station_id", "station_id AS site_id", "1L AS site_size"
    )
    return null_safe_join(members, sites, ["site"]).drop("site").unionByName(singletons)

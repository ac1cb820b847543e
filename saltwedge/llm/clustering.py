"""Lloyd's k-means in exact integer arithmetic, sharded by dimension.

The vectors form a matrix that is partitioned into row blocks and column shards. Each task holds tiles from one
shard and needs only that shard's slice of the centroids. In each iteration:

1. each tile computes the partial squared distances from its rows to the centroid slices;
2. ``reduceByKey`` sums each block's partial distances, and each row is assigned to its nearest centroid;
3. the labels are sent back to the tiles, and each shard updates its centroid slice from its own sums.

Tiles are never shuffled, and map-side aggregation reduces a cluster of any size to one sum per task. Integer
addition is order-independent, so the result does not depend on partitioning or task retries.
"""

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.storage.scratch import materialise, scratch_root

DEFAULT_CLUSTERS = 8
DEFAULT_ITERATIONS = 10
QUANTISATION_SCALE = 1024
# Each shard shuffles one value per row and cluster per iteration, so its width should be several times the cluster count.
SHARD_WIDTH = 32
BLOCK_ROWS = 4096

_MAX_LONG = 2**63 - 1


class ClusteringResult(NamedTuple):
    """The quantised integer ``centroids``, and ``assignments`` with one row per vector."""

    centroids: list[list[int]]
    assignments: DataFrame


@dataclass(frozen=True)
class _BlockLayout:
    """The matrix partitioning scheme. Blocks are keyed by (stripe, index), where a stripe is an input partition."""

    dimensions: int
    shard_width: int
    stripes: int

    @property
    def shards(self) -> int:
        return math.ceil(self.dimensions / self.shard_width)

    def cut(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(
            matrix, range(self.shard_width, self.dimensions, self.shard_width)
        )

    def task(self, stripe: int, shard: int) -> int:
        return shard * self.stripes + stripe

    def integers(self, values: np.ndarray) -> np.ndarray:
        """Cast whole numbers to the narrowest dtype, or to Python ints if their distances could overflow 64 bits."""
        max_abs = int(np.abs(values).max())
        if self.dimensions * (2 * max_abs) ** 2 > _MAX_LONG:
            return np.frompyfunc(int, 1, 1)(values)
        return values.astype(np.min_scalar_type(-max_abs - 1))


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int = DEFAULT_CLUSTERS,
    rounds: int = DEFAULT_ITERATIONS,
    seed: int = 0,
    scale: int = QUANTISATION_SCALE,
    shard_width: int = SHARD_WIDTH,
    block_rows: int = BLOCK_ROWS,
) -> ClusteringResult:
    """Cluster the ``embedding`` of each ``vec_id``, quantising every component x to floor(``scale`` * x).

    The initial centroids are the vectors with the smallest SHA-256 of '<seed>:<vec_id>'; null ids sort last, and
    ties are broken by vector. Each iteration sets a centroid to the mean of its vectors, rounded down; an empty
    cluster keeps its centroid. A vector equidistant from two centroids is assigned to the lower cluster index.

    The assignments have ``vec_id``, ``cluster``, the squared ``distance``, and its sums ``cluster_inertia`` and
    ``inertia``; values that overflow 64 bits are null. Vectors that are null, have the wrong length or contain a
    null or non-finite component are dropped. Duplicate rows are counted and returned once per occurrence. Fewer
    vectors than ``clusters`` give fewer centroids, and empty input gives an empty result. Other columns are ignored.
    """
    if min(dimensions, clusters, shard_width, block_rows) < 1:
        raise ValueError(
            "dimensions, clusters, shard_width and block_rows must be at least 1"
        )
    spark = vectors.sparkSession
    scaled = vectors.select(
        "vec_id",
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    valid_vectors = scaled.filter((F.array_size("vector") == dimensions) & is_finite)
    seeded_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_centroids = [
        row.vector
        for row in valid_vectors.orderBy(seeded_hash.asc_nulls_last(), "vector").take(
            clusters
        )
    ]
    empty_assignments = valid_vectors.selectExpr(
        "vec_id", "int(NULL) AS cluster", "bigint(NULL) AS distance"
    ).limit(0)
    if not initial_centroids:
        return ClusteringResult([], _with_inertia(empty_assignments, 0))

    grid = _BlockLayout(dimensions, shard_width, valid_vectors.rdd.getNumPartitions())
    blocks = _checkpointed_blocks(valid_vectors, grid, block_rows)
    shards = [
        blocks.mapPartitions(partial(_extract_shard_tiles, shard=shard, grid=grid))
        for shard in range(grid.shards)
    ]
    tiles = spark.sparkContext.union(shards).persist(StorageLevel.MEMORY_AND_DISK)
    centroid_slices = grid.cut(grid.integers(np.floor(initial_centroids)))
    for remaining_iterations in range(rounds, -1, -1):
        broadcasts = [
            spark.sparkContext.broadcast(centroid_slice)
            for centroid_slice in centroid_slices
        ]
        nearest = _assign_clusters(tiles, broadcasts, grid)
        if not remaining_iterations:
            break
        previous_slices, centroid_slices = centroid_slices, _update_centroids(
            tiles, nearest, broadcasts, grid
        )
        if all(map(np.array_equal, previous_slices, centroid_slices)):
            break

    block_assignments = (
        blocks.mapValues(operator.itemgetter(0)).join(nearest, grid.stripes).values()
    )
    rows = block_assignments.flatMap(
        lambda pair: zip(pair[0], *(column.tolist() for column in pair[1]))
    )
    rows = rows.map(lambda row: (*row[:2], _long_or_none(row[2])))
    assignments = materialise(
        spark.createDataFrame(rows, empty_assignments.schema, verifySchema=False)
    )
    tiles.unpersist()
    return ClusteringResult(
        np.hstack(centroid_slices).tolist(),
        _with_inertia(assignments, len(initial_centroids)),
    )


def _checkpointed_blocks(
    valid_vectors: DataFrame, grid: _BlockLayout, block_rows: int
) -> RDD:
    """Return each block's ids and matrix, checkpointed so that tiles stay consistent if partitions are recomputed."""

    def build_blocks(stripe: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        for block_index, batch in enumerate(batched(rows, block_rows)):
            ids, vectors = zip(*batch)
            yield (stripe, block_index), (ids, grid.integers(np.floor(vectors)))

    scratch_root(valid_vectors.sparkSession)
    blocks_rdd = valid_vectors.rdd.mapPartitionsWithIndex(build_blocks)
    blocks_rdd.checkpoint()
    blocks_rdd.keys().first()
    return blocks_rdd


def _extract_shard_tiles(
    blocks: Iterable[tuple], shard: int, grid: _BlockLayout
) -> Iterator[tuple]:
    """Yield a single record per task: the shard index and that shard's tile from each block in the partition."""
    yield shard, {
        block_id: grid.cut(matrix)[shard].copy() for block_id, (_, matrix) in blocks
    }


def _assign_clusters(
    tiles: RDD, centroid_slices: list[Broadcast], grid: _BlockLayout
) -> RDD:
    """Return each row's nearest centroid and its squared distance to that centroid, keyed by block."""

    def compute_partial_distances(entry: tuple) -> Iterator[tuple]:
        shard, shard_tiles = entry
        centroids = _upcast(centroid_slices[shard].value)
        for block_id, tile in shard_tiles.items():
            rows = _upcast(tile)
            sq_distances = (
                (rows**2).sum(axis=1)[:, None]
                - 2 * (rows @ centroids.T)
                + (centroids**2).sum(axis=1)
            )
            yield block_id, (
                sq_distances
                if sq_distances.dtype == object
                else _downcast(sq_distances)
            )

    totals = tiles.flatMap(compute_partial_distances).reduceByKey(
        lambda a, b: _upcast(a) + _upcast(b), grid.stripes
    )
    return totals.mapValues(
        lambda distances: (
            distances.argmin(axis=1).astype(np.int32),
            distances.min(axis=1),
        )
    )


def _update_centroids(
    tiles: RDD, nearest: RDD, centroid_slices: list[Broadcast], grid: _BlockLayout
) -> list[np.ndarray]:
    """Recompute each shard's slice of the centroids as the means of their assigned rows."""

    def route_labels(entry: tuple) -> list[tuple]:
        (stripe, block_index), (labels, _) = entry
        return [
            (grid.task(stripe, shard), block_index, labels.tobytes())
            for shard in range(grid.shards)
        ]

    def compute_partial_sums(entry: tuple) -> Iterator[tuple]:
        (shard, shard_tiles), label_rows = entry
        labels = {row.number: np.frombuffer(row.labels, np.int32) for row in label_rows}
        for (_, block_index), tile in shard_tiles.items():
            # Append a column of ones so that its sums give the cluster sizes.
            rows = np.column_stack([_upcast(tile), np.ones(len(tile), np.int64)])
            sums = np.zeros(
                (len(centroid_slices[shard].value), rows.shape[1]), rows.dtype
            )
            np.add.at(sums, labels[block_index], rows)
            yield shard, sums.astype(object)

    def compute_means(entry: tuple) -> tuple:
        shard, (sums, sizes) = entry[0], np.hsplit(entry[1], [-1])
        return shard, grid.integers(
            np.where(
                sizes > 0, sums // np.maximum(sizes, 1), centroid_slices[shard].value
            )
        )

    task_labels = nearest.flatMap(route_labels).toDF(
        "task int, number int, labels binary"
    )
    labelled_tiles = tiles.zip(
        task_labels.repartitionById(tiles.getNumPartitions(), "task").rdd.glom()
    )
    updated = (
        labelled_tiles.flatMap(compute_partial_sums)
        .reduceByKey(operator.add, grid.shards)
        .map(compute_means)
        .collectAsMap()
    )
    return [updated[shard] for shard in range(grid.shards)]


def _with_inertia(assignments: DataFrame, clusters: int) -> DataFrame:
    exact_sum = F.expr(f"sum(coalesce(CAST(distance AS decimal(28)), {_MAX_LONG + 1}))")
    sums = {
        cluster: int(total)
        for cluster, total in assignments.groupBy("cluster").agg(exact_sum).collect()
    }
    cluster_inertias = F.lit(
        [_long_or_none(sums.get(cluster, 0)) for cluster in range(clusters)]
    ).cast("array<bigint>")
    total_inertia = F.lit(_long_or_none(sum(sums.values()))).cast("bigint")
    return assignments.withColumns(
        {
            "cluster_inertia": cluster_inertias[F.col("cluster")],
            "inertia": total_inertia,
        }
    )


def _upcast(values: np.ndarray) -> np.ndarray:
    return values if values.dtype == object else values.astype(np.int64)


def _downcast(non_negative_values: np.ndarray) -> np.ndarray:
    return non_negative_values.astype(np.min_scalar_type(non_negative_values.max()))


def _long_or_none(non_negative_value: int) -> int | None:
    return non_negative_value if non_negative_value <= _MAX_LONG else None

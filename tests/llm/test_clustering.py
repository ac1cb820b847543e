"""Check that sharded k-means (Lloyd's algorithm) exactly matches a pure-Python integer implementation."""

import math
import random

import pytest

from saltwedge.llm import queries
from saltwedge.llm.clustering import cluster_vectors
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import sha256, with_conflicting_columns
from tests.support.tables import assert_same_rows, read_stored_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(rows, dimensions, clusters, rounds, seed):
    quantised = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        quantised, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in shuffled[:clusters]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[1] for _, vector in quantised]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantised, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantised
    ]

    def build_row(vec_id, distance, cluster):
        cluster_inertia = sum(d for _, d, c in assignments if c == cluster)
        total_inertia = sum(d for _, d, _ in assignments)
        metrics = {
            "distance": distance,
            "cluster_inertia": cluster_inertia,
            "inertia": total_inertia,
        }
        return {"vec_id": vec_id, "cluster": cluster} | {
            k: v if v < 2**63 else None for k, v in metrics.items()
        }

    return centroids, [build_row(*assignment) for assignment in assignments]


def random_vectors(count, dimensions):
    rng = random.Random(count)
    return [
        (i, [rng.gauss(i % 3 - 1, 1) for _ in range(dimensions)]) for i in range(count)
    ]


def assert_equals_brute_force(
    spark, rows, dimensions, clusters, rounds, **sharding_options
):
    vectors = with_conflicting_columns(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA),
        "cluster",
        "distance",
        "vector",
    ).repartition(2)
    result = cluster_vectors(
        vectors, dimensions, clusters, rounds, seed=5, **sharding_options
    )
    centroids, expected = brute_force_clusters(
        rows, dimensions, clusters, rounds, seed=5
    )
    assert result.centroids == centroids
    assert_same_rows(result.assignments, expected)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_stored_rows(sample_dir, "embeddings")
    ]
    centroids, expected = brute_force_clusters(
        rows, dimensions=64, clusters=8, rounds=10, seed=3
    )
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [row | {"centroid_sha256": digests[row["cluster"]]} for row in expected]
    assert_same_rows(queries.embedding_clusters(spark, sample_dir), expected)


@pytest.mark.parametrize(("shard_width", "block_rows"), [(2, 7), (5, 1000)])
def test_handles_edge_case_rows_across_shard_layouts(spark, shard_width, block_rows):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 6,
        *([0.0] * 4 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = random_vectors(60, 5)
    rows += [
        *enumerate(invalid_vectors, 100),
        *rows[:5],
        (None, [0.5] * 5),
        (None, [0.0] * 5),
        (1, [-1e-9] * 5),
    ]
    assert_equals_brute_force(
        spark, rows, 5, 4, 3, shard_width=shard_width, block_rows=block_rows
    )


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    result = cluster_vectors(
        create_small_dataframe(
            spark, [(i, [1.0, -0.3]) for i in range(3)], VECTORS_SCHEMA
        ),
        2,
        shard_width=1,
    )
    assert result.centroids == [[1024, -308]] * 3
    assert sorted(result.assignments.collect()) == [(i, 0, 0, 0, 0) for i in range(3)]


def test_large_components_do_not_lose_precision(spark):
    rows = [
        *random_vectors(20, 3),
        (20, [3e38, 1.0, -3e38]),
        (21, [-1e30, 2.0, 7.0]),
        (22, [8e5, 8e5, -8e5]),
    ]
    assert_equals_brute_force(spark, rows, 3, 2, 2, shard_width=2, block_rows=4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_returns_empty_result_without_valid_vectors(spark, rows):
    centroids, assignments = cluster_vectors(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), 2
    )
    assert (centroids, assignments.collect()) == ([], [])
    assert assignments.columns == [
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
    ]

import numpy as np
import pytest

from saltwedge.llm.embedding_dedup import find_embedding_duplicates
from saltwedge.llm.subspaces import (
    rotate_and_quantise,
    split_blocks,
    unit_vectors,
    within,
)
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    reference_components,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("dimension", "cell_rows"), [(64, 16_384), (64, 40), (5, 40), (19, 100)]
)
def test_links_match_all_pairs_comparison(spark, dimension, cell_rows):
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(60, dimension))
    # Mix clusters with cosine similarities around the threshold, dense near-duplicates, and exact and scaled duplicates.
    borderline = centres[rng.integers(60, size=500)] + rng.normal(
        0, 0.23, (500, dimension)
    )
    near_duplicates = centres[0] + rng.normal(0, 0.01, (250, dimension))
    vectors = rng.permutation(
        np.concatenate(
            [
                borderline,
                near_duplicates,
                borderline[:30],
                3 * borderline[:10],
                [borderline[0]] * 50,
            ]
        )
    )

    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalised @ normalised.T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    embeddings = create_small_dataframe(
        spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    assert collect_by_id(
        find_embedding_duplicates(embeddings, cell_rows=cell_rows), "vec_id"
    ) == {
        vec_id: {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum() - 1,
            "component_id": component_id,
            "kept": component_id == vec_id,
        }
        for vec_id, component_id in components.items()
    }


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        create_small_dataframe(spark, rows + [(23, [-2.0])] * 2, EMBEDDINGS_SCHEMA),
        "vector",
        "node",
        "kept",
    )
    actual = sorted(
        (row["vec_id"], row["n_links"], row["component_id"])
        for row in collect_rows(find_embedding_duplicates(embeddings))
    )
    assert actual == [(vec_id, 0, vec_id) for vec_id in range(12)] + [
        (20, 1, 20),
        (21, 1, 20),
        (22, 0, 22),
        *[(23, 1, 23)] * 2,
    ]
    assert collect_rows(find_embedding_duplicates(embeddings.limit(0))) == []


def test_vector_with_null_id_has_no_links(spark):
    result = find_embedding_duplicates(
        create_small_dataframe(
            spark, [(None, [1.0]), (1, [1.0]), (2, [1.0])], EMBEDDINGS_SCHEMA
        )
    )
    assert result.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_rows_with_duplicate_ids_are_linked_independently(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, 2.0]),
        (5, [2.0, 0.0]),
        (5, [0.0, 3.0]),
        (5, [-1.0, 0.0]),
    ]
    result = find_embedding_duplicates(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    ).filter("vec_id = 5")
    assert result.orderBy("n_links").collect() == [
        (5, 0, 5, True),
        (5, 1, 1, False),
        (5, 2, 2, False),
    ]


@pytest.mark.parametrize("block_size", [1, 3, 8])
def test_range_join_returns_each_matching_pair_once(block_size):
    left, right = (
        np.random.default_rng(0).normal(0, 25, (2, 1500, block_size)).astype(np.int8)
    )
    block = split_blocks(64, block_size, 0.95)[0]
    match_counts = np.zeros((1500, 1500), int)
    for left_indices, right_indices, matches in block.range_join(left, right):
        match_counts[np.ix_(left_indices, right_indices)] += matches
    assert match_counts.any()
    assert np.array_equal(
        match_counts,
        np.square(left[:, None].astype(int) - right).sum(axis=2) <= block.budget,
    )


@pytest.mark.parametrize("dimension", [2, 19, 64, 768])
def test_quantisation_preserves_pairs_at_threshold(dimension):
    base, orthogonal = map(
        unit_vectors, np.random.default_rng(dimension).normal(size=(2, 500, dimension))
    )
    orthogonal = unit_vectors(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    left = rotate_and_quantise(base)
    right = rotate_and_quantise(0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal)

    def is_within_budget(columns, budget):
        return within(left[:, columns], right[:, columns], budget).diagonal()

    blocks = split_blocks(dimension, 8, 0.95)
    assert np.any(
        [is_within_budget(block.columns, block.budget) for block in blocks], axis=0
    ).all()
    assert np.all(
        [is_within_budget(block.code_columns, block.code_budget) for block in blocks]
    )

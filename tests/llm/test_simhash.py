import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from saltwedge.llm.gray_index import (
    find_hamming_pairs,
    gray_rank,
    find_near_duplicate_edges,
)
from saltwedge.llm.simhash import drop_near_duplicates, cluster_by_simhash
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    reference_components,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_fingerprints(count, seed):
    """Generate fingerprints, most a few bit flips from an earlier one, to cover transitive matches and near misses."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 4, 5, 32]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints[:count], np.uint64))


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1000, 2**63 - 1, 2**63, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    actual_df = create_small_dataframe(spark, list(zip(codes)), "code bigint").select(
        gray_rank(F.col("code")).alias("rank")
    )
    assert [row["rank"] + 2**63 for row in collect_rows(actual_df)] == ranks


@pytest.mark.parametrize("sizes", [(1, 1), (5, 300), (257, 70), (700, 700)])
def test_hamming_pairs_match_brute_force(sizes):
    left, right = (make_near_duplicate_fingerprints(size, seed=1) for size in sizes)
    actual = [
        pair
        for a, b in find_hamming_pairs(left, right, 3)
        for pair in np.column_stack([a, b]).tolist()
    ]
    assert (
        sorted(actual)
        == np.argwhere(np.bitwise_count(left[:, None] ^ right) <= 3).tolist()
    )


@pytest.mark.parametrize("max_page_size", [1, 7, 1000])
def test_index_connected_components_match_brute_force(spark, max_page_size):
    unsigned = make_near_duplicate_fingerprints(1200, seed=2)
    signed = unsigned.view(np.int64)
    reference_edges = signed[
        np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= 3)
    ].tolist()
    edge_rows = collect_rows(
        find_near_duplicate_edges(
            create_small_dataframe(
                spark, list(zip(signed.tolist())), "fingerprint bigint"
            ),
            3,
            max_page_size,
        )
    )
    actual_edges = [(edge["node"], edge["other"]) for edge in edge_rows]
    assert reference_components(signed.tolist(), actual_edges) == reference_components(
        signed.tolist(), reference_edges
    )


def test_clusters_match_brute_force(spark):
    variants = [
        prose(seed, 1500) + " " + prose(n_extra, n_extra)
        for seed in range(3)
        for n_extra in range(0, 24, 3)
    ]
    texts = [*EDGE_CASE_TEXTS, "ONE", variants[5].upper(), *variants]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    actual = collect_by_id(cluster_by_simhash(documents(spark, texts)))
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_components(actual, edges)


def test_keeps_one_document_per_cluster(spark):
    docs = with_conflicting_columns(
        documents(spark, [prose(1), None, prose(2), "", prose(1)]),
        "fingerprint",
        "row",
        "leads",
    )
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id >= 2")))
    assert deduplicated_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == [0, 1, 2]
    assert collect_rows(drop_near_duplicates(docs.limit(0))) == []


def test_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, "B"),
        (2, "a"),
        (None, "a"),
        (None, "c"),
        (None, "d"),
        (None, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    assert deduplicated_df.orderBy("text").collect() == [
        (1, "B"),
        (1, "a"),
        (None, "c"),
        (None, "d"),
    ]

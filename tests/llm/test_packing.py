import random
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from saltwedge.llm.packing import (
    SEQUENCE_LENGTHS,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support.tables import assert_same_rows, collect_rows


def make_token_counts_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id bigint, tokens int")


def test_assigns_chunk_to_best_fitting_sequence():
    # First-fit would pack the size-2 chunk with the size-7 chunk.
    assert pack_best_fit([7, 4, 4, 2], {10: 10}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )


def test_selects_length_with_lowest_cost_per_token_then_shrinks_to_fit():
    assert pack_best_fit([5, 5, 5, 5], {5: 6, 10: 10})[2] == [10, 10]
    assert pack_best_fit([5, 5, 5, 5], {5: 4, 10: 10})[2] == [5, 5, 5, 5]
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10})[2] == [6, 6, 6]


def test_best_fit_matches_brute_force():
    def pack_brute_force(sizes, costs):
        capacities, sequences, placements = [], [], {}
        for chunk, size in sorted(enumerate(sizes), key=lambda item: -item[1]):
            if not any(
                length - sum(chunk_sizes) >= size
                for length, chunk_sizes in zip(capacities, sequences)
            ):
                remaining_tokens = sum(sizes) - sum(map(sum, sequences))
                capacities.append(
                    min(
                        (n for n in sorted(costs) if n >= size),
                        key=lambda n: costs[n] / min(n, remaining_tokens),
                    )
                )
                sequences.append([])
            free_space = [
                length - sum(chunk_sizes)
                for length, chunk_sizes in zip(capacities, sequences)
            ]
            sequence_id = free_space.index(
                min(space for space in free_space if space >= size)
            )
            placements[chunk] = sequence_id, sum(sequences[sequence_id])
            sequences[sequence_id].append(size)
        lengths = [
            min((n for n in sorted(costs) if n >= sum(chunk_sizes)), key=costs.get)
            for chunk_sizes in sequences
        ]
        return (
            *map(list, zip(*(placements[chunk] for chunk in sorted(placements)))),
            lengths,
        )

    rng = random.Random(4)
    for _ in range(300):
        costs = {
            length: rng.randint(1, 60)
            for length in rng.sample(range(4, 40), rng.randint(1, 4))
        }
        sizes = [rng.randint(1, max(costs)) for _ in range(rng.randint(1, 40))]
        assert pack_best_fit(sizes, costs) == pack_brute_force(sizes, costs)


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(6.5, 1.2)) + 1 for _ in range(3000)] + [
        8192,
        8193,
        1_000_000,
    ]
    docs = make_token_counts_df(spark, enumerate(sizes))
    layout = collect_rows(pack_documents(docs, "tokens", pool_sequences=64))

    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for chunk in sorted(layout, key=lambda chunk: chunk["doc_offset"]):
        assert (
            chunk["doc_offset"] == tokens_per_doc[chunk["doc_id"]]
            and chunk["doc_offset"] % 8192 == 0
        )
        tokens_per_doc[chunk["doc_id"]] += chunk["n_tokens"]
    for chunk in sorted(layout, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == tokens_per_sequence[chunk["sequence_id"]]
        tokens_per_sequence[chunk["sequence_id"]] += chunk["n_tokens"]
    lengths = {(chunk["sequence_id"], chunk["sequence_length"]) for chunk in layout}
    assert tokens_per_doc == dict(enumerate(sizes))
    assert lengths == {
        (sequence_id, min(n for n in SEQUENCE_LENGTHS if n >= n_tokens))
        for sequence_id, n_tokens in tokens_per_sequence.items()
    }
    assert sum(sizes) / sum(length for _, length in lengths) > 0.99
    assert_same_rows(
        pack_documents(docs.repartition(5), "tokens", pool_sequences=64), layout
    )


def test_sequences_follow_custom_sort_order(spark):
    layout = pack_documents(
        make_token_counts_df(spark, enumerate([4] * 6)),
        "tokens",
        {8: 1},
        [-F.col("doc_id")],
        pool_sequences=1,
    )
    assert [
        row["doc_id"] for row in collect_rows(layout.orderBy("sequence_id", "offset"))
    ] == [5, 4, 3, 2, 1, 0]


def test_handles_edge_case_rows(spark):
    docs = make_token_counts_df(
        spark, [(1, None), (2, 0), (3, -1), (4, 3), (4, 3), (None, 2)]
    )
    layout = pack_documents(
        with_conflicting_columns(docs, "size", "pool", "before", "offset"),
        "tokens",
        {8: 1},
    )
    assert sorted((row["offset"], row["doc_id"]) for row in collect_rows(layout)) == [
        (0, 4),
        (3, 4),
        (6, None),
    ]
    assert collect_rows(pack_documents(docs.limit(0), "tokens")) == []
    with pytest.raises(ValueError, match="length"):
        pack_documents(docs, "tokens", {})


def test_assembles_sequences_from_token_ids(spark):
    tokens = create_small_dataframe(
        spark,
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7])],
        "doc_id bigint, token_ids array<int>",
    )
    sequences = assemble_sequences(
        pack_documents(tokens, F.size("token_ids"), {4: 1}), tokens, pad_id=9
    )
    assert [
        (row["token_ids"], row["offsets"])
        for row in collect_rows(sequences.orderBy("sequence_id"))
    ] == [
        ([1, 2, 3, 4], [0]),
        ([6, 7, 5, 9], [0, 2]),
    ]


def test_assembly_does_not_silently_drop_chunks(spark):
    tokens = create_small_dataframe(
        spark, [(None, [1, 2, 3]), (2, [6])], "doc_id bigint, token_ids array<int>"
    )
    layout = pack_documents(tokens, F.size("token_ids"), {4: 1})
    assert collect_rows(assemble_sequences(layout, tokens)) == [
        {"sequence_id": 0, "token_ids": [1, 2, 3, 6], "offsets": [0, 3]}
    ]
    with pytest.raises(SparkRuntimeException, match="document 2 has fewer tokens"):
        assemble_sequences(layout, tokens.filter("doc_id IS NULL")).collect()

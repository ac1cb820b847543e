"""Check that automaton-based deduplication removes the same words as a brute-force lookup of all windows."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from saltwedge.llm import packets, phrase_automata, queries, substring_dedup
from saltwedge.llm.packets import ShardRouter, unpack
from saltwedge.llm.phrase_automata import Shard
from saltwedge.llm.substring_dedup import remove_repeated_passages
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.plans import executed_plans
from tests.support.tables import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force_dedup(docs, width):
    tokenized = [
        (
            math.inf if doc_id is None else doc_id,
            re.findall(r"[^\x20\x09-\x0D]+", text or ""),
        )
        for doc_id, text in docs
    ]
    windows = [
        list(zip(*(words[offset:] for offset in range(width))))
        for _, words in tokenized
    ]
    first_seen = {}
    for (sort_key, _), doc_windows in zip(tokenized, windows):
        first_seen |= {
            window: min(sort_key, first_seen.get(window, sort_key))
            for window in doc_windows
        }
    for (doc_id, _), (sort_key, words), doc_windows in zip(docs, tokenized, windows):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if first_seen[window] < sort_key
            for offset in range(width)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "text": cleaned_text,
        }


def patchwork(seed):
    """Generate text that interleaves random words with shared passages, some with one word changed."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 6)):
        start = rng.randrange(200)
        passage = prose(rng.randrange(3), 400).split()[
            start : start + rng.choice([12, 13, 14, 40, 200])
        ]
        if rng.random() < 0.3:
            passage[rng.randrange(len(passage))] = "changed"
        words += passage + prose(rng.random(), rng.choice([0, 1, 20])).split()
    return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.repeated_passage_report, sample_dir)
    assert 50 < sum(row["n_removed"] > 0 for row in expected) < len(expected)
    assert_same_rows(queries.repeated_passage_report(spark, sample_dir), expected)


def test_dedup_matches_hand_computed_example(spark):
    texts = ["a b c d a b c", "x a\nb  c y z", "c y z A b c", "xa b c dx"]
    cleaned = remove_repeated_passages(
        documents(spark, texts), window_words=3
    ).collect()
    assert sorted(cleaned) == [
        (0, 7, 0, texts[0]),
        (1, 6, 3, "x y z"),
        (2, 6, 3, "A b c"),
        (3, 4, 0, texts[3]),
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "fan_out"), [(10**8, 100), (50_000, 100), (50_000, 3)]
)
def test_edge_cases_match_brute_force(spark, monkeypatch, shard_bytes, fan_out):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(phrase_automata, "AUTOMATON_BYTES", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(patchwork, range(120)),
        *[prose(7, 90)] * 40,
        *["é😀\x00 " * 14] * 2,
    ]
    random.Random(1).shuffle(texts)
    docs = [
        *enumerate(texts, -50),
        (None, patchwork(1)),
        (None, prose(8)),
        (None, prose(8) + " end"),
    ]
    docs += [
        *[(500, patchwork(500))] * 30,
        *[(501, prose(9))] * 2,
        (501, "start " + prose(9)),
        (502, prose(9, 50)),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, docs, DOCS_SCHEMA), "shard", "copies", "n_words"
    )
    assert_same_rows(
        remove_repeated_passages(docs_df, shard_bytes=shard_bytes),
        list(brute_force_dedup(docs, 13)),
    )


@pytest.mark.parametrize(("width", "alphabet"), [(1, 300), (2, 20), (9, 2)])
def test_highly_repetitive_texts_match_brute_force(spark, width, alphabet):
    rng = random.Random(width)
    docs = [
        (
            doc_id,
            " ".join(str(rng.randrange(alphabet)) for _ in range(rng.randrange(25))),
        )
        for doc_id in range(80)
    ]
    cleaned_df = remove_repeated_passages(
        create_small_dataframe(spark, docs, DOCS_SCHEMA), width, shard_bytes=1000
    )
    assert_same_rows(cleaned_df, list(brute_force_dedup(docs, width)))


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    # Force collisions: with a zero multiplier, a window's hash equals the hash of its last word.
    monkeypatch.setattr(phrase_automata, "_ODD_MULTIPLIER", np.uint64(0))
    cleaned = collect_by_id(
        remove_repeated_passages(
            documents(spark, ["a b c", "x y c", "a b c"]), window_words=3
        )
    )
    assert [cleaned[doc_id]["n_removed"] for doc_id in range(3)] == [0, 0, 3]


def test_hash_collisions_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(phrase_automata, "_ODD_MULTIPLIER", np.uint64(0))
    texts = ["a b c d e p q c", "x y c", "x y c", "p q c", "z b c d e"]
    cleaned = collect_by_id(
        remove_repeated_passages(documents(spark, texts), window_words=3)
    )
    assert [cleaned[doc_id]["text"] for doc_id in range(5)] == [
        texts[0],
        "x y c",
        "",
        "",
        "z",
    ]


@pytest.mark.parametrize(
    ("check_bits", "multiplier"), [(0, 3), (8, 3), (32, 0), (32, 1)]
)
def test_dedup_with_weak_hashes_matches_brute_force(
    spark, monkeypatch, check_bits, multiplier
):
    monkeypatch.setattr(substring_dedup, "_CHECK_BITS", check_bits)
    monkeypatch.setattr(phrase_automata, "_ODD_MULTIPLIER", np.uint64(multiplier))
    rng = random.Random(check_bits + multiplier)
    texts = [
        *map(patchwork, range(60)),
        *(" ".join(rng.choices("abc", k=30)) for _ in range(40)),
    ]
    docs = [(rng.choice([None, *range(60)]), text) for text in texts]
    cleaned_df = remove_repeated_passages(
        create_small_dataframe(spark, docs, DOCS_SCHEMA),
        window_words=6,
        shard_bytes=10_000,
    )
    assert_same_rows(cleaned_df, list(brute_force_dedup(docs, 6)))


def test_ignores_matches_across_document_boundaries():
    shard = Shard(pa.table({"doc_id": [1, 2, 3], "text": ["x a", "b y", "a b"]}))
    assert shard.covered([b" a b "], np.array([0])).tolist() == [False] * 4 + [True] * 2


def test_texts_are_shuffled_once(spark, sample_dir):
    with executed_plans(spark) as plans:
        queries.repeated_passage_report(spark, sample_dir).collect()
    assert sum("Scan parquet" in operator for operator in plans[-1].splitlines()) == 1
    assert plans.count("FlatMapCoGroupsInArrow") == 3


def test_packets_round_trip_records_by_shard():
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 500))
    packed = ShardRouter.between(7).pack(2, records)
    for i, shard in enumerate(packed["shard"].to_pylist()):
        assert np.array_equal(
            unpack(packed["records"].slice(i, 1), 3),
            records[:, records[0] % 7 == shard],
        )
    assert unpack(packed["records"], 3).shape == records.shape


def test_empty_input_returns_empty_result(spark):
    cleaned_df = remove_repeated_passages(documents(spark, []))
    assert (cleaned_df.columns, cleaned_df.collect()) == (
        ["doc_id", "n_words", "n_removed", "text"],
        [],
    )

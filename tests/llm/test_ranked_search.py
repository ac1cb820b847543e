"""Check that signature-based search matches brute force while scoring far fewer documents."""

import math
import random
import re
from collections import Counter

import pytest

from saltwedge.llm import queries
from saltwedge.llm.ranked_search import _Scorer, search
from saltwedge.llm.signatures import build_index, encode_keyed_texts, terms_of
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


def reference_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(docs, items, top_k):
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(reference_terms(text)))
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def compute_score(counts, terms):
        length_norm = 10 + 90 * counts.total() * n_docs // n_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term]
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    for item_id in {item_id for item_id, _ in items}:
        terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in reference_terms(text)
        }
        scored = [
            (compute_score(counts, terms & counts.keys()), doc_id)
            for doc_id, counts in doc_term_counts
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        for rank, (score, doc_id) in enumerate(scored[:top_k], 1):
            if score:
                yield {
                    "item_id": item_id,
                    "rank": rank,
                    "doc_id": doc_id,
                    "score": score,
                }


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.benchmark_matches, sample_dir)
    assert len(expected) > 100
    assert_same_rows(queries.benchmark_matches(spark, sample_dir), expected)


def test_score_matches_hand_computed_value(spark):
    actual_df = search(
        documents(spark, ["Tide, tide-pool", "pool", "..."]),
        create_small_dataframe(spark, [(7, "TIDE tide")], ITEMS),
    )
    assert actual_df.collect() == [(7, 1, 0, 693 * (2_000_000_000 // (2000 + 8 * 145)))]
    assert actual_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


@pytest.mark.parametrize(("top", "batch_terms"), [(10, 20_000), (2, 400)])
def test_edge_cases_match_brute_force(spark, top, batch_terms):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 + 7 * seed) for seed in range(60)),
        *[prose(99, 30)] * 70,
        "rare_word",
    ]
    docs = [
        *enumerate(texts),
        (None, prose(99, 30)),
        (None, "one more"),
        (3, "one"),
        (3, "one other"),
    ]
    items = [
        *enumerate([*EDGE_CASE_TEXTS, prose(99, 12), prose(5, 900), "rare", "absent"]),
        (None, "one"),
        (9, "東京"),
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, docs, DOCS), "key", "score", "rank", "item_id"
    ).repartition(3)
    items_df = with_conflicting_columns(
        create_small_dataframe(spark, items, ITEMS), "doc_id", "term", "batch"
    )
    assert_same_rows(
        search(docs_df, items_df, top, batch_terms=batch_terms),
        list(brute_force_search(docs, items, top)),
    )


def test_score_upper_bounds_are_valid_and_prune_most_documents(spark):
    docs = documents(
        spark, [prose(seed, random.Random(seed).randint(1, 600)) for seed in range(500)]
    )
    texts = {row.key: bytes(row.text) for row in encode_keyed_texts(docs).collect()}
    doc_freq = Counter(term for text in texts.values() for term in set(terms_of(text)))
    query_terms = [
        set(terms_of(prose(seed, 30).encode())) for seed in range(1000, 1010)
    ]
    weights = [
        {term: int(1000 * math.log(1002 / (2 * doc_freq[term] + 1))) for term in terms}
        for terms in query_terms
    ]
    scorer = _Scorer(weights, 500, sum(len(terms_of(text)) for text in texts.values()))
    blocks = (
        build_index(docs)
        .filter("keys IS NOT NULL")
        .drop("terms", "holders")
        .toArrow()
        .to_batches()
    )
    pairs_by_query = [[] for _ in query_terms]
    for query, keys, bounds in scorer.bounds(blocks):
        pairs_by_query[query] += [
            (*scorer.scores(texts[key], [query]), bound)
            for key, bound in zip(keys, bounds)
        ]
    for pairs in pairs_by_query:
        assert len(pairs) == 500 and all(score <= bound for score, bound in pairs)
        assert sum(bound >= sorted(pairs)[-10][0] for _, bound in pairs) < 50


def test_search_with_index_reloaded_from_parquet(spark, tmp_path):
    docs = [(seed, prose(seed, 50)) for seed in range(40)]
    items = [(1, prose(3, 10))]
    build_index(create_small_dataframe(spark, docs, DOCS)).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    actual_df = search(
        create_small_dataframe(spark, docs, DOCS),
        create_small_dataframe(spark, items, ITEMS),
        index=index_df,
    )
    assert_same_rows(actual_df, list(brute_force_search(docs, items, 10)))


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "word")]), (["word"], []), ([None, "?"], [(1, "word")])],
)
def test_returns_empty_result_when_nothing_matches(spark, texts, items):
    actual_df = search(
        documents(spark, texts), create_small_dataframe(spark, items, ITEMS)
    )
    assert (actual_df.columns, actual_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )

from itertools import combinations

import numpy as np
import pytest

from saltwedge.llm import queries
from saltwedge.llm.quality import (
    extract_features,
    filter_by_quality_score,
    train_quality_model,
    with_quality_score,
)
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows, read_stored_rows

LABELS_SCHEMA = "doc_id bigint, quality int"
# XOR labels: not linearly separable on single words, so the model needs feature interactions.
PAIRS = {"red cat": 1, "red dog": 0, "tan cat": 0, "tan dog": 1}


@pytest.fixture(scope="module")
def pair_model(spark):
    labels_df = create_small_dataframe(
        spark,
        [*enumerate(list(PAIRS.values()) * 500), (0, None), (1, 7), (-1, 1)],
        LABELS_SCHEMA,
    )
    return train_quality_model(documents(spark, list(PAIRS) * 500), labels_df, ["lang"])


def test_model_learns_word_interactions(spark, pair_model):
    docs = with_conflicting_columns(documents(spark, PAIRS), "score", "metadata")
    filtered_df = filter_by_quality_score(docs, pair_model, ["lang"])
    assert filtered_df.columns == docs.columns
    assert sorted(row["text"] for row in collect_rows(filtered_df)) == [
        "red cat",
        "tan dog",
    ]


def test_linear_time_scoring_matches_pairwise_sum(pair_model):
    features, values = pair_model.vector(extract_features(b"red cat and TAN dog!", [3]))
    weights = pair_model.weights
    pairwise_sum = sum(
        a @ b
        for a, b in combinations(weights["factors"][features] * values[:, None], 2)
    )
    expected = weights["bias"][0] + weights["linear"][features] @ values + pairwise_sum
    assert pair_model.margin(features, values) == pytest.approx(expected)


def test_held_out_accuracy(spark, sample_dir):
    scores = collect_by_id(queries.quality_scores(spark, sample_dir))
    held_out = [
        label
        for label in read_stored_rows(sample_dir, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(label["quality"], scores[label["doc_id"]]["predicted"]) for label in held_out]
    ).T
    assert (y_true == y_pred).mean() > max(0.92, y_true.mean())
    assert y_pred[y_true == 1].mean() > 0.98


def test_scoring_handles_edge_cases_and_empty_input(spark, pair_model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    rows = sorted(
        collect_rows(with_quality_score(docs.union(docs), pair_model, ["lang"])),
        key=lambda row: row["doc_id"],
    )
    assert rows[::2] == rows[1::2] and rows[0]["score"] == rows[2]["score"]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert collect_rows(with_quality_score(docs.limit(0), pair_model)) == []


def test_training_handles_edge_cases_and_empty_labels(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "label", "first")
    no_labels_model = train_quality_model(
        docs, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert {
        row["score"] for row in collect_rows(with_quality_score(docs, no_labels_model))
    } == {0.5}
    all_positive_model = train_quality_model(
        docs.union(docs),
        create_small_dataframe(
            spark, [(doc_id, 1) for doc_id in range(7)], LABELS_SCHEMA
        ),
    )
    assert filter_by_quality_score(docs, all_positive_model).count() == 7
    null_text_model = train_quality_model(
        docs, create_small_dataframe(spark, [(0, 0)], LABELS_SCHEMA)
    )
    assert collect_by_id(with_quality_score(docs, null_text_model))[0]["score"] < 0.5

from collections import Counter

import numpy as np
import pytest

from saltwedge.llm import queries
from saltwedge.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
)
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows, read_stored_rows


def make_schedules_df(spark, **schedules_by_source):
    return create_small_dataframe(
        spark,
        list(schedules_by_source.items()),
        "source string, schedule array<double>",
    )


def test_redistributes_budget_from_exhausted_sources(spark):
    docs = documents(spark, ["ten words " * 5] * 400, sources=["a", "B", None, "é"])
    plan = collect_rows(queries.standard_curriculum(docs))
    # B and null have weight 5 and are capped at 2000 each. The remaining 2000 of 6000 is split 2:1 between a and é.
    targets = {"B": 2000, "a": 4000 / 3, "é": 2000 / 3, None: 2000}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert Counter(row["source"] for row in plan for _ in row["positions"]) == {
        "B": 200,
        "a": 133,
        "é": 67,
        None: 200,
    }
    assert max(len(row["positions"]) for row in plan) == 2
    assert_same_rows(queries.standard_curriculum(docs.repartition(7)), plan)


def test_source_mix_follows_schedules(spark):
    docs = with_conflicting_columns(
        documents(spark, ["word"] * 3000, ["rising", "flat", "late"]),
        "position",
        "size",
        "row",
    )
    schedules = make_schedules_df(
        spark, rising=[0.0, 2.0], flat=[1.0], late=[0.0, 0.0, 4.0]
    )
    ordered_rows = collect_rows(
        apply_curriculum(docs, plan_curriculum(docs, schedules))
    )
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    assert ordered_rows[0]["size"] == ordered_rows[0]["row"] == "clash"
    for time in (0.25, 0.5, 0.75, 1):
        counts = Counter(
            row["source"] for row in ordered_rows if row["position"] <= time
        )
        expected = [1000 * time**2, 1000 * time, 1000 * max(2 * time - 1, 0) ** 2]
        assert [counts["rising"], counts["flat"], counts["late"]] == pytest.approx(
            expected, abs=0.51
        )


def test_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    mix = collect_rows(queries.source_mix(spark, sample_dir))
    targets = {row["source"]: row["target"] for row in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row["size"] for row in mix))
    for source, target in targets.items():
        source_rows = [row for row in mix if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            row["taken"] <= 2 * row["size"] and target <= 2 * row["source_size"]
            for row in source_rows
        )


def test_targets_and_positions_match_python_reference(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    mix = collect_by_id(queries.source_mix(spark, sample_dir))
    doc_sizes = {
        doc["doc_id"]: len((doc["text"] or "").encode().split()) for doc in docs
    }
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    schedule_indices = {
        source: i % 3
        for i, source in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    targets, remaining_weights = {}, {
        source: (5, 2, 1)[schedule_index]
        for source, schedule_index in schedule_indices.items()
    }
    while remaining_weights:
        budget_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in remaining_weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * budget_per_weight
            for source, weight in remaining_weights.items()
        }
        remaining_weights = {
            source: weight
            for source, weight in remaining_weights.items()
            if source not in targets
        }
    for doc in docs:
        actual = [
            mix[doc["doc_id"]][name] for name in ("size", "source_size", "target")
        ]
        assert actual == pytest.approx(
            [
                doc_sizes[doc["doc_id"]],
                source_sizes[doc["source"]],
                targets[doc["source"]],
            ]
        )

    times = np.linspace(0, 1, 20_001)
    for source, schedule_index in schedule_indices.items():
        cumulative_weights = np.cumsum(
            [
                0,
                *np.interp(
                    (times[1:] + times[:-1]) / 2,
                    [0, 0.5, 1],
                    queries.SCHEDULES[schedule_index],
                ),
            ]
        )
        occurrences = sorted(
            (position, row["size"])
            for row in mix.values()
            if row["source"] == source
            for position in row["positions"]
        )
        positions, word_counts = np.array(occurrences).T
        midpoints = (np.cumsum(word_counts) - word_counts / 2) / targets[source]
        assert positions == pytest.approx(
            np.interp(midpoints, cumulative_weights / cumulative_weights[-1], times),
            abs=1e-6,
        )


@pytest.mark.parametrize("doc_id", ["7", "NULL"])
def test_rows_with_duplicate_ids_are_sampled_individually(spark, doc_id):
    texts = ["the same"] * 60 + [f"text {i}" for i in range(40)]
    docs = documents(spark, texts).selectExpr(
        f"bigint({doc_id}) AS doc_id", "text", "source"
    )
    schedules = make_schedules_df(spark, web=[1.0])
    plan = plan_curriculum(docs, schedules, budget=1.5)
    assert Counter(
        (row["size"], len(row["positions"])) for row in collect_rows(plan)
    ) == {(2, 1): 50, (2, 2): 50}
    assert_same_rows(
        plan_curriculum(docs.repartition(3), schedules, budget=1.5), collect_rows(plan)
    )
    ordered_texts = [row["text"] for row in collect_rows(apply_curriculum(docs, plan))]
    assert Counter(ordered_texts[:100]) == Counter(texts)
    assert ordered_texts[100:] == ordered_texts[:50]


def test_same_id_and_text_in_different_sources_are_distinct_documents(spark):
    docs = documents(spark, ["the same"] * 3, ["web", "", None]).selectExpr(
        "7L AS doc_id", "text", "source"
    )
    schedules = make_schedules_df(spark, **{"web": [2.0], "": [1.0]})
    assert [
        row["source"]
        for row in collect_rows(
            apply_curriculum(docs, plan_curriculum(docs, schedules))
        )
    ] == ["web", "", "web"]


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS, ["a", "a", "blank", "a", "unlisted", "zero", "a"]
    )
    schedules = make_schedules_df(
        spark, a=[1.0, None], blank=[1.0], zero=[float("nan"), -1.0], absent=[9.0]
    )
    plan = collect_by_id(
        plan_curriculum(docs.union(docs.filter("doc_id = 3")), schedules, budget=5)
    )
    assert [plan[doc_id]["size"] for doc_id in range(7)] == [0, 0, 0, 1, 2, 6, 60_000]
    assert [len(plan[doc_id]["positions"]) for doc_id in range(7)] == [
        0,
        0,
        0,
        2,
        0,
        0,
        2,
    ]
    empty_docs = docs.limit(0)
    assert (
        collect_rows(
            apply_curriculum(
                empty_docs,
                plan_curriculum(
                    empty_docs, assign_schedules_round_robin(empty_docs, [[1]])
                ),
            )
        )
        == []
    )

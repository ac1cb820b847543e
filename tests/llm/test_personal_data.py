"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest

from saltwedge.llm.pii import crf
from saltwedge.llm.pii.examples import generate_synthetic_examples
from saltwedge.llm.pii.network import ForwardPass, initial_weights
from saltwedge.llm.pii.scan import find_personal_data
from saltwedge.llm.pii.tagger import train_tagger
from saltwedge.llm.spans import redact
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_tuples,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        generate_synthetic_examples(
            documents(spark, [*map(prose, range(200)), *EDGE_CASE_TEXTS])
        )
    )


@pytest.fixture(scope="module")
def no_tagger(spark):
    return train_tagger(generate_synthetic_examples(documents(spark, [])))


def plain_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(scores, transitions, path):
    transition_score = sum(
        transitions[a, b] for a, b in itertools.pairwise([0, *path, 0])
    )
    return transition_score + sum(row[tag] for row, tag in zip(scores, path))


def test_pattern_spans_match_python_regex_reference(spark, no_tagger):
    rng = random.Random(0)
    parts = ["a@b.c", "_", "+", "@", ".", "-", " ", "😀", "1.2.3.4", "256", "007"]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-2233"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    actual = collect_by_id(find_personal_data(documents(spark, texts), no_tagger))
    assert [as_tuples(actual[doc_id]["pattern_spans"]) for doc_id in range(400)] == [
        plain_spans(text) for text in texts
    ]
    assert all(row["spans"] == row["pattern_spans"] for row in actual.values())
    assert {span["kind"] for row in actual.values() for span in row["spans"]} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_patterns_avoid_catastrophic_backtracking(spark, no_tagger):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "1.2.3.4, " * 20_000,
    ]
    actual = collect_by_id(find_personal_data(documents(spark, texts), no_tagger))
    assert [len(actual[doc_id]["spans"]) for doc_id in range(4)] == [0, 0, 1, 20_000]


def test_tagger_detects_pii_missed_by_patterns_in_unseen_text(tagger):
    values = {
        "(415) 555-0137": "phone",
        "078-05-1120": "ssn",
        "marly[at]inbox[dot]org": "email",
        "9807915762804491": "card",
        "DE44 5001 0517 5407 3249 31": "iban",
    }
    cases = [
        (prose(1000 + i, 20 + i) + " ", *item)
        for i, item in enumerate(list(values.items()) * 30)
    ]
    predictions = tagger.find(
        [f"{prefix}{value} {prose(prefix, 30)}" for prefix, value, _ in cases]
    )
    expected = [
        [(kind, len(prefix), len(prefix + value))] for prefix, value, kind in cases
    ]
    assert (
        np.mean([predicted == spans for predicted, spans in zip(predictions, expected)])
        >= 0.95
    )
    assert not any(
        tagger.find(
            [
                f"{prose(seed)} in 1987, version 2.0. {prose(-seed)}"
                for seed in range(2000, 2200)
            ]
        )
    )


# The last four contexts use delimiters that are not in the tagger's training data.
@pytest.mark.parametrize(
    "context",
    ["id:%s", "x=%s;", '"%s"', "<%s>", "[%s]", "\t%s\t", "**%s**", "['%s']", "(to:%s)"],
)
def test_spans_fully_cover_values_next_to_punctuation(tagger, context):
    rng, templates = random.Random(context), [
        "###-##-####",
        "#### #### #### ####",
        "###-###-####",
        "1#.##.#.1##",
    ]
    values = [
        re.sub("#", lambda _: str(rng.randrange(10)), template)
        for template in templates * 40
    ]
    texts = [
        f"{prose(value, 15)} {context % value} {prose(value + context, 15)}"
        for value in values
    ]

    def is_covered(value, text, spans):
        return any(
            start <= text.index(value) <= end - len(value) for _, start, end in spans
        )

    assert np.mean(list(map(is_covered, values, texts, tagger.find(texts)))) >= 0.9


def test_isbns_and_decimals_cause_few_false_positives(tagger):
    numbers = [
        "3.14159265358979",
        "0.577215664901",
        "ISBN 978-3-16-148410-0",
        "978-0-306-40615-7",
    ] * 25
    predictions = tagger.find(
        [f"{prose(i, 15)} {number} {prose(-i, 15)}" for i, number in enumerate(numbers)]
    )
    assert sum(map(bool, predictions)) <= 2


def test_text_without_pii_has_few_decoding_candidates(tagger):
    symbols = np.frombuffer(prose(5000, 1500).encode(), np.uint8)
    scores = ForwardPass(tagger.weights, symbols[:, None]).scores[:, :, 0]
    assert len(
        crf.candidate_positions(scores[:, 0] - scores[:, 1:].max(axis=1))
    ) < 0.01 * len(symbols)


def test_spans_are_not_split_at_window_boundaries(tagger):
    filler = prose(7, 400)
    texts = [
        f"{filler[:start]} 4111 1111 1111 1112 {filler}" for start in range(400, 500)
    ]
    assert tagger.find(texts) == [
        [("card", start + 1, start + 20)] for start in range(400, 500)
    ]


def test_redacts_pii_and_handles_edge_case_rows(spark, tagger):
    text = "the ring on (415) 555-0137 or her.name@inbox.example.org and then"
    docs = with_conflicting_columns(
        documents(spark, [text, *EDGE_CASE_TEXTS]), "spans", "pattern_spans"
    )
    redacted = find_personal_data(docs.union(docs), tagger).withColumn(
        "clean", redact("text", "spans")
    )
    rows = sorted(collect_rows(redacted), key=lambda row: row["doc_id"])
    assert rows[::2] == rows[1::2]
    assert [row["clean"] for row in rows[::2]] == [
        "the ring on [REDACTED] or [REDACTED] and then",
        *EDGE_CASE_TEXTS,
    ]
    assert as_tuples(rows[0]["spans"]) == [("phone", 12, 26), ("email", 30, 56)]
    assert collect_rows(find_personal_data(docs.limit(0), tagger)) == []


@pytest.mark.parametrize("windows, margin", [(1, 0), (3, 32), (384, 32)])
def test_inference_scores_match_training_scores(windows, margin):
    rng = np.random.default_rng(0)
    weights = initial_weights(13, 10, 6, rng)
    symbols = rng.integers(129, size=(128, windows))
    expected = ForwardPass(weights, symbols, training=True).scores[
        margin : 128 - margin
    ]
    np.testing.assert_allclose(
        ForwardPass(weights, symbols, margin=margin).scores, expected, atol=1e-6
    )


def test_inference_has_low_memory_overhead():
    weights = initial_weights(13, 10, 6, np.random.default_rng(0))
    symbols = np.zeros((512, 384), np.uint8)
    tracemalloc.start()
    try:
        scores = ForwardPass(weights, symbols).scores
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * scores.nbytes


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in initial_weights(3, 4, 3, rng).items()
    }
    weights["transitions"] = -rng.random((3, 3))
    symbols = rng.integers(3, size=(4, 1))
    tags = np.array([[1], [2], [0], [1]])

    def compute_loss():
        scores = ForwardPass(weights, symbols).scores[:, :, 0]
        transitions = weights["transitions"]
        path_scores = [
            path_score(scores, transitions, path)
            for path in itertools.product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, transitions, tags[:, 0]
        )

    network = ForwardPass(weights, symbols, training=True)
    d_scores, d_transitions = crf.loss_gradients(
        network.scores, tags, weights["transitions"]
    )
    for name, gradient in {
        **network.gradients(d_scores),
        "transitions": d_transitions,
    }.items():
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_viterbi_finds_best_path_and_pruning_is_lossless():
    rng = np.random.default_rng(1)
    for _ in range(20):
        transitions = -crf.MAX_PENALTY * rng.random((3, 3)) ** 3
        crf.constrain_transitions(transitions)
        scores = rng.normal(0, 3, (5, 3))
        best_path = max(
            itertools.product(range(3), repeat=5),
            key=lambda path: path_score(scores, transitions, path),
        )
        assert tuple(crf.viterbi_decode(scores, np.arange(5), transitions)) == best_path

        long_scores = np.tile([1.0, 0, 0], (500, 1))
        long_scores[rng.integers(500, size=12), rng.integers(1, 3, size=12)] = 30
        positions = crf.candidate_positions(
            long_scores[:, 0] - long_scores[:, 1:].max(axis=1)
        )
        tags = np.zeros(500, int)
        tags[positions] = crf.viterbi_decode(
            long_scores[positions], positions, transitions
        )
        assert (
            len(positions) < 500
            and (
                tags == crf.viterbi_decode(long_scores, np.arange(500), transitions)
            ).all()
        )

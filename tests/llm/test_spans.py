import random
import time

from saltwedge.llm.spans import SPANS_TYPE, redact
from saltwedge.sources.tables import create_small_dataframe
from tests.llm.support import collect_by_id


def run_redaction(spark, cases):
    rows = [
        (doc_id, text, [("kind", *span) for span in spans])
        for doc_id, (text, spans) in enumerate(cases)
    ]
    annotated_df = create_small_dataframe(
        spark, rows, f"doc_id bigint, text string, spans {SPANS_TYPE}"
    )
    redacted = collect_by_id(
        annotated_df.select("doc_id", redact("text", "spans", "#").alias("text"))
    )
    return [redacted[doc_id]["text"] for doc_id in range(len(cases))]


def reference_redaction(text, spans):
    result, max_end = "", 0
    for start, end in spans:
        if start >= max_end:
            result += text[max_end:start] + "#"
        max_end = max(max_end, end)
    return result + text[max_end:]


def test_overlapping_spans_share_one_placeholder(spark):
    cases = [
        ("abcdefgh", [(0, 3), (1, 2), (2, 4), (4, 5), (7, 8)]),
        ("abc", [(1, 900)]),
        ("", []),
        (None, [(0, 1)]),
    ]
    assert run_redaction(spark, cases) == ["##fg#", "a#", "", None]


def test_redaction_matches_python_reference(spark):
    rng, cases = random.Random(0), []
    for _ in range(300):
        text = "".join(
            rng.choices(
                "ab é東😀\r\n\x85\u2028", k=rng.choice([1, 255, 256, 257, 512, 3000])
            )
        )
        starts = sorted(rng.choices(range(len(text)), k=rng.randint(0, 8)))
        cases.append(
            (
                text,
                [
                    (start, min(start + rng.randint(1, 300), len(text)))
                    for start in starts
                ],
            )
        )
    assert run_redaction(spark, cases) == [reference_redaction(*case) for case in cases]


def test_long_text_is_not_rescanned_per_span(spark):
    line, n_lines = "é" * 90 + "123456789\n", 30_000
    start_time = time.monotonic()
    result = run_redaction(
        spark,
        [
            (
                line * n_lines,
                [(offset + 90, offset + 99) for offset in range(0, 100 * n_lines, 100)],
            )
        ],
    )
    assert result == [("é" * 90 + "#\n") * n_lines]
    # Rescanning the text for every span would take several minutes.
    assert time.monotonic() - start_time < 90

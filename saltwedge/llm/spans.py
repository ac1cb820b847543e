"""Find, merge and redact text spans using built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column, bind_once
from saltwedge.llm.expressions import prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Spark scans from the start of a string to locate a code point, so substrings are taken from chunks of this length.
_CHUNK_SIZE = 256


class Pattern(NamedTuple):
    """Defines a span kind as the leftmost non-overlapping matches of ``regex``, filtered by ``check``.

    ``marker`` is a substring that every match contains. Texts without it skip the regex search.
    """

    kind: str
    regex: str
    check: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


def find_spans(text: Column, pattern: Pattern) -> Column:
    """Return the spans matching a pattern, in order. Null text returns an empty array."""

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(F.lit(pattern.kind), end - F.length(match), end)
        return F.when(match.isNotNull() & pattern.check(match), span)

    def locate_matches(matches: Column) -> Column:
        # Spark does not return match offsets, so derive them from the alternating split segments and matches.
        offset_deltas = F.zip_with(
            F.split(text, pattern.regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = F.filter(
            F.zip_with(matches, prefix_scan(offset_deltas, operator.add), build_span),
            lambda span: span.isNotNull(),
        )
        return F.when(F.array_size(matches) > 0, spans.cast(SPANS_TYPE))

    matched_spans = F.when(
        text.contains(pattern.marker),
        bind_once(F.regexp_extract_all(text, F.lit(pattern.regex), 0), locate_matches),
    )
    return F.coalesce(matched_spans, F.array().cast(SPANS_TYPE))


def pattern_spans(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Return the spans of all patterns, sorted by start and then pattern order. Different kinds may overlap."""
    return _by_start(F.concat(*(find_spans(text, pattern) for pattern in patterns)))


def add_spans(base_spans: Column, extra_spans: Column) -> Column:
    """Return all base spans plus the extra spans not covered by another span, sorted by start."""

    def tag_spans(spans: Column, is_base: bool) -> Column:
        return F.transform(
            spans, lambda span: span.withField("is_base", F.lit(is_base))
        )

    def drop_covered_spans(spans: Column) -> Column:
        masked_spans = F.zip_with(
            spans,
            _running_max_end(spans),
            lambda span, max_end: F.when(span.is_base | (span.end > max_end), span),
        )
        return F.transform(
            F.filter(masked_spans, lambda span: span.isNotNull()),
            lambda span: span.dropFields("is_base"),
        )

    return bind_once(
        _by_start(F.concat(tag_spans(base_spans, True), tag_spans(extra_spans, False))),
        drop_covered_spans,
    )


def redact(
    text: ColumnOrName, spans: ColumnOrName, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each span, or group of overlapping spans, with a placeholder. Spans must be sorted by start.

    Null texts and texts without spans are returned unchanged. The cost per span is independent of its offset.
    """
    text = as_column(text)

    def rebuild_text(sorted_spans: Column, chunks: Column) -> Column:
        def build_segment(span: Column, max_end: Column) -> Column:
            start = F.coalesce(span.start, F.length(text))
            replacement = F.when(span.isNotNull(), placeholder).otherwise("")
            return F.when(
                start >= max_end,
                F.concat(
                    _chunked_substring(chunks, max_end, start - max_end), replacement
                ),
            )

        return F.array_join(
            F.zip_with(sorted_spans, _running_max_end(sorted_spans), build_segment), ""
        )

    def apply_redactions(sorted_spans: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        return F.when(
            (F.array_size(sorted_spans) > 0) & text.isNotNull(),
            bind_once(
                chunks, lambda bound_chunks: rebuild_text(sorted_spans, bound_chunks)
            ),
        )

    return F.coalesce(bind_once(as_column(spans), apply_redactions), text)


def count_kind(spans: ColumnOrName, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.array_size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable, so ties keep their input order."""
    return F.array_sort(spans, lambda left, right: left.start - right.start)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans.getField("end")), F.greatest)


def _chunked_substring(chunks: Column, start: Column, length: Column) -> Column:
    """Extract ``length`` code points at offset ``start`` from a text split into chunks."""
    covering_chunks = F.slice(
        chunks,
        (start / _CHUNK_SIZE).cast("int") + 1,
        (length / _CHUNK_SIZE).cast("int") + 2,
    )
    return F.substr(F.array_join(covering_chunks, ""), start % _CHUNK_SIZE + 1, length)

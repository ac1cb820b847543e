"""Detect personally identifiable information (PII) in a DataFrame of documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.llm.expressions import array_sum, text_or_empty
from saltwedge.llm.pii.tagger import Tagger
from saltwedge.llm.spans import SPANS_TYPE, Pattern, add_spans, pattern_spans

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_BATCH_CHARACTERS = 2 << 20


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    return F.length(_extract_digits(match)).between(14, 19) & (
        array_sum(terms) % 10 == 0
    )


# The lookbehinds and possessive quantifiers do not change what matches; they keep matching linear-time on any input.
PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        "+",
    ),
)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (regex matches plus tagger predictions).

    Scores every character of every text in a single pass with no shuffle. All rows are preserved, including
    duplicates, and null or empty text has no spans. Empty input returns no rows, and existing columns with these
    names are overwritten. Use ``spans.redact`` to remove the detected PII.
    """

    @F.arrow_udf(SPANS_TYPE)
    def tagged_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for batch in _batch_texts(texts) for spans in tagger.find(batch)],
            _ARROW_SPANS_TYPE,
        )

    tagged_docs = docs.withColumns(
        {
            "pattern_spans": pattern_spans(F.col("text"), PATTERNS),
            "spans": tagged_spans(text_or_empty()),
        }
    )
    return tagged_docs.withColumn(
        "spans", add_spans(F.col("pattern_spans"), F.col("spans"))
    )


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, num_chars = [], 0
    for text in texts:
        batch.append(text.as_py())
        num_chars += len(batch[-1])
        if num_chars >= _BATCH_CHARACTERS:
            yield batch
            batch, num_chars = [], 0
    yield batch

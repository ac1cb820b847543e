"""Threshold-scaled document sketches, also known as FracMinHash (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Unlike a fixed-size sketch, it
grows with the document, and a shingle sampled in one document is sampled in all. Documents of very different
sizes can therefore be compared, and the sketch of a collection is the union of its documents' sketches.

A short text may have no hash below the threshold, leaving an empty sketch that gives no estimate. Compare such
texts with a ``fraction`` of 1. This module uses only built-in Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column, bind_once
from saltwedge.llm.expressions import words
from saltwedge.skew.joins import null_safe_join

SAMPLING_FRACTION = 1 / 8
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def build_sketch(
    text: ColumnOrName,
    fraction: float = SAMPLING_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return a text's sampled shingle hashes in ascending order, ignoring case and whitespace differences.

    Texts can be any length; one shorter than ``shingle_words`` forms a single shingle. Null, empty and blank texts
    all have the same sketch.
    """

    def hash_shingles(hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.array_size(hashes) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(hashes, start, shingle_words)), 1
            ),
        )

    word_hashes = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    return _downsample_hashes(bind_once(word_hashes, hash_shingles), fraction)


def merge_sketches(
    *sketches: ColumnOrName, fraction: float = SAMPLING_FRACTION
) -> Column:
    """Return the union of the sketches, downsampled if ``fraction`` is lower than the one they were built with.

    Null sketches, such as those from an outer join, are ignored. If all are null, the result is empty.
    """
    return _downsample_hashes(F.flatten(F.array_compact(F.array(*sketches))), fraction)


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of the query document's shingles that also occur in the reference document.

    Returns null if either sketch is null or the query sketch is empty.
    """
    return F.try_divide(
        F.array_size(F.array_intersect(query, reference)), F.array_size(query)
    )


def overlap(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the ``containment`` of the smaller document in the larger, or null if either sketch is empty."""
    return F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.least(F.array_size(left), F.array_size(right)),
    )


def to_hex(hashes: ColumnOrName) -> Column:
    """Serialise a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(hex_string: ColumnOrName) -> Column:
    """Parse a sketch serialised by ``to_hex``."""
    hex_hashes = F.regexp_extract_all(as_column(hex_string), F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def containment_in_collection(
    sketches: DataFrame, collection: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the ``containment`` of each key's merged ``sketch`` in the union of the collection's sketches.

    A key can identify a document or an entire source. Merged sketches are exploded to one row per hash, so neither
    side has to fit in memory. Containment in an empty collection is 0, and keys with no hashes get null.
    """
    query_hashes = sketches.select(
        *keys, F.explode_outer("sketch").alias("_hash")
    ).distinct()
    collection_hashes = collection.select(
        F.explode("sketch").alias("_hash"), F.lit(True).alias("_known")
    ).distinct()
    matched_fraction = F.try_divide(F.count("_known"), F.count("_hash"))
    return (
        null_safe_join(query_hashes, collection_hashes, ["_hash"], "left")
        .groupBy(*keys)
        .agg(matched_fraction.alias("containment"))
    )


def _downsample_hashes(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    threshold = min(int(fraction * _MAX_HASH), _MAX_HASH)
    return F.sort_array(
        F.array_distinct(F.filter(hashes, lambda value: value <= threshold))
    )

"""Bit-sliced Bloom filter signature index, based on BitFunnel (Goodwin et al., 2017).

A document's signature is a Bloom filter of its terms. Signatures of the same width form a block, which is stored
transposed: slice ``i`` is a bitmap of the documents that have bit ``i`` set. ANDing a few slices gives the
documents that may contain a term. False positives are possible, but false negatives are not.

A term is inserted once for each of the ``TIERS`` its frequency reaches, so the slices also bound term frequency.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from saltwedge.llm.expressions import text_or_empty
from saltwedge.llm.word_arrays import hash_words, slice_batches, split_words

TIERS = (1, 2, 3, 5)

_NUM_PROBES = 4
# Widths are rounded up to a power of two, giving a false positive rate of about 1 in 200.
_BITS_PER_ENTRY = 10
_HASH_MULTIPLIERS = (
    hash_words(bytes([seed]) for seed in range(len(TIERS) * _NUM_PROBES)).reshape(
        -1, _NUM_PROBES
    )
    | 1
)
_BATCH_BYTES = 4 << 20
# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_INDEX_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "top_counts": pa.list_(pa.int64()),
        "slices": pa.binary(),
        "terms": pa.list_(pa.binary()),
        "holders": pa.list_(pa.int64()),
    }
)


def terms_of(text: bytes) -> list[bytes]:
    """Tokenise UTF-8 text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALISATION_TABLE).split()


def encode_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's index ``key``, ``doc_id`` and ``text`` cast to binary."""
    key = F.xxhash64("doc_id", "text").alias("key")
    return docs.select(key, "doc_id", text_or_empty().cast("binary").alias("text"))


def build_index(docs: DataFrame) -> DataFrame:
    """Build the signature index in a single pass with no shuffle. It can be stored and reused for any query.

    Rows with ``slices`` are signature blocks, holding document ``keys``, ``lengths`` in terms and maximum term
    frequencies (``top_counts``). Each remaining row lists the ``terms`` of a few thousand documents and their exact
    document frequencies (``holders``) within that batch. Documents with no terms are omitted.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                list(_build_index_rows(batch)), _INDEX_SCHEMA
            )
            pa.default_memory_pool().release_unused()

    return (
        encode_keyed_texts(docs)
        .drop("doc_id")
        .mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def compute_probe_hashes(terms: Iterable[bytes]) -> np.ndarray:
    """Compute a hash for each tier, probe and term. Its high bits select a slice."""
    return _HASH_MULTIPLIERS[:, :, None] * hash_words(terms)


class SignatureBlock:
    """A block of bit-sliced signatures, decoded from an index row with ``slices``."""

    def __init__(
        self, keys: list[int], lengths: list[int], top_counts: list[int], slices: bytes
    ):
        self.keys, self.lengths = np.array(keys), lengths
        self._slices = np.frombuffer(slices, np.uint8).reshape(-1, (len(keys) + 7) // 8)
        # Upper bound, per tier and document, on the frequency of a term that does not reach the next tier.
        self.ceilings = np.array(
            [*(np.minimum(top_counts, tier - 1) for tier in TIERS[1:]), top_counts]
        )

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        """Return a mask by tier, term and document: 0 if the term frequency is definitely below the tier, else 1."""
        slice_indices = probes >> (65 - len(self._slices).bit_length())
        bitmaps = np.bitwise_and.reduce(
            self._slices.take(slice_indices.view(np.int64), axis=0), axis=1
        )
        for lower_tier, higher_tier in zip(bitmaps, bitmaps[1:]):
            higher_tier &= lower_tier
        return np.unpackbits(bitmaps, axis=2, count=len(self.keys))


def _build_index_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    normalised = pa.array(
        [text.translate(_NORMALISATION_TABLE) for text in batch["text"].to_pylist()],
        pa.large_binary(),
    )
    words, rows = split_words(normalised.view(pa.large_string()))
    if not len(words):
        return
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_pylist()
    lengths = np.bincount(rows)
    doc_term_pairs, term_freqs = np.unique(
        rows * len(vocabulary) + encoded.indices.to_numpy(), return_counts=True
    )
    rows, term_ids = np.divmod(doc_term_pairs, len(vocabulary))
    yield {"terms": vocabulary, "holders": np.bincount(term_ids)}

    max_term_freqs = np.zeros_like(lengths)
    np.maximum.at(max_term_freqs, rows, term_freqs)
    tiers, pair_indices = np.nonzero(term_freqs >= np.array(TIERS)[:, None])
    rows = rows[pair_indices]
    hashes = hash_words(vocabulary)[term_ids[pair_indices]]
    _, width_bits = np.frexp(np.bincount(rows) * _BITS_PER_ENTRY)
    for bits in np.unique(width_bits[lengths > 0]).tolist():
        doc_mask = width_bits == bits
        entry_mask = doc_mask[rows]
        columns = (np.cumsum(doc_mask) - 1)[rows[entry_mask]]
        signatures = np.zeros((1 << bits, doc_mask.sum()), bool)
        signatures[
            (_HASH_MULTIPLIERS[tiers[entry_mask]] * hashes[entry_mask, None])
            >> (64 - bits),
            columns[:, None],
        ] = True
        yield {
            "keys": batch["key"].to_numpy()[np.flatnonzero(doc_mask)],
            "lengths": lengths[doc_mask],
            "top_counts": max_term_freqs[doc_mask],
            "slices": np.packbits(signatures, axis=1).tobytes(),
        }

"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.llm.expressions import text_or_empty
from saltwedge.llm.gray_index import find_near_duplicate_edges
from saltwedge.skew.components import connected_components
from saltwedge.skew.groups import first_per_key
from saltwedge.skew.joins import JoinBatch, null_safe_join, prepare_lookup_table
from saltwedge.storage.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
# Small enough that the per-bit counts of a batch fit in uint16.
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit fingerprint of UTF-8 text as the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts are read once, in full,
    and never shuffled; fingerprints are deduplicated before indexing. Null and empty texts have fingerprint 0 and
    are clustered like any other. Duplicate rows are preserved, null ids sort last, empty input returns no rows,
    and other columns are ignored.
    """
    return _find_components(docs, shingle_words, max_distance).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``cluster_by_simhash`` cluster: the first by id, then by text."""
    clusters = _find_components(docs, shingle_words, max_distance).withColumn(
        "leads", F.expr("doc_id <=> component_id")
    )
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_or("leads").alias("leads"), F.count("*").alias("uses")
    )
    duplicate_ids = JoinBatch.of(id_stats.filter("NOT leads OR uses > 1"), ["doc_id"])
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    ambiguous_ids = duplicate_ids.rows.filter("leads")
    deduplicated = duplicate_ids.remove_from(rows).select("row.*")
    if ambiguous_ids.isEmpty():
        return deduplicated

    # A non-unique id does not identify the cluster's representative row, so recompute those rows' fingerprints.
    ambiguous_rows = null_safe_join(
        duplicate_ids.narrow(rows), ambiguous_ids, ["doc_id"], "left_semi"
    )
    ambiguous_rows = ambiguous_rows.withColumn(
        "fingerprint", _fingerprint("row.text", shingle_words)
    )
    representatives = null_safe_join(
        ambiguous_rows, clusters.filter("leads").distinct(), ["doc_id", "fingerprint"]
    )
    return deduplicated.union(
        first_per_key(representatives, ["component"], ["row.text"]).select("row.*")
    )


def _fingerprint(text_col: str, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(encoded.as_py(), shingle_words) for encoded in texts), pa.int64()
        )

    return compute_fingerprints(text_or_empty(text_col).cast("binary"))


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Cluster documents, labelling each cluster with a fingerprint (``component``) that is unique even if ids are not."""
    fingerprinted = materialise(
        docs.select("doc_id", _fingerprint("text", shingle_words).alias("fingerprint"))
    )
    unique_fingerprints = materialise(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(unique_fingerprints, max_distance)
    )
    duplicates = materialise(
        unique_fingerprints.join(
            prepare_lookup_table(components.withColumnRenamed("node", "fingerprint")),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = duplicates.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    cluster_lookup = prepare_lookup_table(
        null_safe_join(duplicates, component_ids, ["component"]).drop(
            "first_id", "copies"
        )
    )
    singleton_defaults = {
        "component": F.coalesce("component", "fingerprint"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return null_safe_join(
        fingerprinted, cluster_lookup, ["fingerprint"], "left"
    ).withColumns(singleton_defaults)

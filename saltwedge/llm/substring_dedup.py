"""Remove passages that also occur in an earlier document, by streaming all documents through Aho-Corasick automata.

One automaton cannot hold all duplicate passages of a corpus, and running every document through many would take
quadratic time. So documents are hash-partitioned into shards, and each shard compiles only its own duplicate passages.

1. Each shard emits the hash of every distinct word n-gram (window), and learns which occur in an earlier document.
2. Consecutive n-grams with consecutive origins are merged into a passage, which is extracted from that document.
3. Each shard verifies the candidate passages against its own words by SHA-256. After a hash collision, the few
   affected n-grams are grouped by their exact text to find their first occurrence.
4. Each shard compiles its passages, streams its full documents through the automata, and removes the matches.

Copies of a text are spread over all shards, and a shard emits each n-gram once however often it occurs.

The n-gram hashes only generate candidates, so they can be short. An n-gram either equals the first one with its hash,
or all its occurrences fail step 3 and are grouped there. Their collisions cause no false positives or false negatives.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltwedge.llm.packets import (
    PACKET_SCHEMA,
    ShardRouter,
    local_state_packet,
    unpack,
    with_local_state,
)
from saltwedge.llm.phrase_automata import Shard, find_duplicate_hashes, word_ngrams
from saltwedge.llm.word_arrays import find_run_starts
from saltwedge.skew.groups import split_by_size
from saltwedge.skew.joins import null_safe_join

WINDOW_WORDS = 13
SHARD_BYTES = 6 << 20

# Longer passages are split at multiples of this offset in their origin, so that near-duplicates share most chunks.
_PASSAGE_WINDOWS = 64
# A hash selects a shard, and this many additional bits distinguish nearly all of the million hashes sent there.
_CHECK_BITS = 32
# A word's global address is its shard number times this value, plus its position in the shard.
_MAX_POSITIONS = 1 << 32
_PASSAGE_KEY = ["origin", "place", "length"]
_REQUEST_SCHEMA = (
    "origin bigint, place bigint, length bigint, shard bigint, seen_at array<bigint>"
)
_PASSAGE_SCHEMA = (
    "origin bigint, place bigint, length bigint, first_id bigint, phrase binary"
)
_UNMATCHED_SCHEMA = "shard bigint, first_id bigint, phrase binary"
_CLEANED_SCHEMA = (
    "doc_id bigint, copies bigint, n_words bigint, n_removed bigint, text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``, joined by single spaces.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of an n-gram of
    ``window_words`` words that also occurs in an input document with a smaller id. Repeats within a text, or between
    rows with the same id, do not count as duplicates; a null id sorts last. Null and blank texts have no words
    and return ''. Texts are never truncated. Duplicate rows are preserved, empty input returns no rows, and other
    columns are ignored. ``docs`` must be deterministic, as it is read more than once.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    rows = _collapse_frequent_duplicates(
        docs.select(F.col("doc_id").cast("bigint"), "text")
    )
    # Add a per-row overhead, since rows without text also use memory.
    total_bytes = (
        rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 1
    )
    processor = _ShardProcessor(
        window_words, ShardRouter.between(math.ceil(total_bytes / shard_bytes))
    )
    sharded = rows.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(processor.routes.shards))
    )

    def apply_per_shard(
        step: Callable, messages: DataFrame, shard_col: str, schema: str
    ) -> DataFrame:
        cogrouped = sharded.groupBy("shard").cogroup(messages.groupBy(shard_col))
        return cogrouped.applyInArrow(
            lambda key, table, received: step(key[0].as_py(), Shard(table), received),
            schema,
        )

    reports = sharded.groupBy("shard").applyInArrow(
        lambda key, table: processor.report(key[0].as_py(), Shard(table)), PACKET_SCHEMA
    )
    occurrences = processor.routes.deliver(reports, fields=4).groupBy("shard")
    origins = occurrences.applyInArrow(
        lambda key, received: processor.find_origins(key[0].as_py(), received),
        PACKET_SCHEMA,
    )
    responses = processor.routes.deliver(origins, fields=3).groupBy("shard")
    requests = responses.applyInArrow(
        lambda key, received: processor.outline(key[0].as_py(), received),
        _REQUEST_SCHEMA,
    )
    passages = apply_per_shard(
        processor.cut,
        requests.select(*_PASSAGE_KEY).distinct(),
        "origin",
        _PASSAGE_SCHEMA,
    )
    # Use a sort-merge join: Spark has no reliable size estimate for either side, and both consumers reuse the shuffles.
    candidates = null_safe_join(requests, passages.hint("merge"), _PASSAGE_KEY).drop(
        "origin", "place"
    )
    unmatched = apply_per_shard(
        processor.confirm,
        candidates.withColumn("phrase", F.unhex(F.sha2("phrase", 256))),
        "shard",
        _UNMATCHED_SCHEMA,
    )
    unmatched = unmatched.withColumn(
        "first_id", F.min("first_id").over(Window.partitionBy("phrase"))
    )
    return (
        apply_per_shard(
            processor.clean,
            candidates.unionByName(unmatched, allowMissingColumns=True),
            "shard",
            _CLEANED_SCHEMA,
        )
        .withColumn("before", F.expr("explode(sequence(0L, copies - 1, 10000L))"))
        .withColumn(
            "copy",
            F.expr("explode(sequence(before + 1, least(before + 10000, copies)))"),
        )
        .select("doc_id", "n_words", "n_removed", F.col("text").cast("string"))
    )


def _collapse_frequent_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copies`` count, collapsing frequent identical rows because they would all hash to the same shard."""
    regular, frequent = split_by_size(rows, ["doc_id"], limit=10)
    regular = regular.withColumn("copies", F.expr("1L"))
    return (
        regular
        if frequent is None
        else regular.union(frequent.groupBy("doc_id", "text").count())
    )


@dataclass(frozen=True)
class _ShardProcessor:
    """The per-shard processing steps, in execution order. ``number`` identifies the shard."""

    window_words: int
    routes: ShardRouter

    def report(self, number: int, shard: Shard) -> pa.Table:
        """Route each n-gram's first occurrence to a shard by hash, and keep its in-shard repeats as local state."""
        positions, hashes, repeat_positions, first_positions = shard.windows(
            self.window_words
        )
        local_state = local_state_packet(
            number,
            np.array(
                [
                    repeat_positions,
                    first_positions,
                    shard.ids_at(first_positions) < shard.ids_at(repeat_positions),
                ]
            ),
        )

        fingerprints, target_shards = (
            part.view(np.int64) for part in np.divmod(hashes, self.routes.shards)
        )
        fingerprints &= (1 << _CHECK_BITS) - 1
        occurrences = [
            target_shards,
            fingerprints,
            shard.ids_at(positions),
            number * _MAX_POSITIONS + positions,
        ]
        return with_local_state(self.routes.pack(number, occurrences), local_state)

    def find_origins(self, number: int, received: pa.Table) -> pa.Table:
        """Respond to each later occurrence of a hash with the address of its earliest occurrence."""
        _, fingerprints, ids, addresses = unpack(received["records"], fields=4)
        duplicates = np.union1d(
            *find_duplicate_hashes(fingerprints.view(np.uint64) << 64 - _CHECK_BITS)
        )
        order = duplicates[
            np.lexsort(
                [addresses[duplicates], ids[duplicates], fingerprints[duplicates]]
            )
        ]
        run_starts = find_run_starts(fingerprints[order])
        earliest = np.repeat(order[run_starts], np.diff(run_starts, append=len(order)))
        is_repeat = earliest != order
        responses = [
            *np.divmod(addresses[order[is_repeat]], _MAX_POSITIONS),
            addresses[earliest[is_repeat]],
        ]
        return with_local_state(self.routes.pack(number, np.array(responses)), received)

    def outline(self, number: int, received: pa.Table) -> pa.Table:
        """Return this shard's candidate passages: origin shard, position, length and local ``seen_at`` positions."""
        _, matched_positions, origin_addresses = unpack(received["records"], fields=3)
        repeat_positions, first_positions, is_later = unpack(
            received["notes"], fields=3
        )
        sources = np.full(
            np.append(matched_positions, repeat_positions).max(initial=0) + 1, -1
        )
        sources[matched_positions] = origin_addresses
        sources[repeat_positions] = np.where(
            (sources[first_positions] < 0) & is_later,
            number * _MAX_POSITIONS + first_positions,
            sources[first_positions],
        )

        positions = np.flatnonzero(sources >= 0)
        origins, offsets = np.divmod(sources[positions], _MAX_POSITIONS)
        run_starts = find_run_starts(
            positions - np.arange(len(positions)),
            origins,
            offsets - positions,
            offsets // _PASSAGE_WINDOWS,
        )
        if self.window_words == 1:
            # Only unigrams can be consecutive across a document boundary.
            run_starts = np.arange(len(positions))
        lengths = np.diff(run_starts, append=len(positions)) + self.window_words - 1
        keys = dict(
            zip(_PASSAGE_KEY, (origins[run_starts], offsets[run_starts], lengths)),
            shard=np.full_like(run_starts, number),
        )
        passages = pa.table(keys | {"seen_at": positions[run_starts]}).group_by(
            list(keys), use_threads=False
        )
        return passages.aggregate([("seen_at", "list")]).rename_columns(
            [*keys, "seen_at"]
        )

    def cut(self, number: int, shard: Shard, requests: pa.Table) -> pa.Table:
        """Extract the text and document id of each requested passage that originates in this shard."""
        positions = requests["place"].to_numpy()
        lengths = requests["length"].to_numpy()
        columns = {
            "first_id": shard.ids_at(positions),
            "phrase": pa.array(shard.phrases(positions, lengths), pa.binary()),
        }
        return pa.table(
            {
                "origin": np.full_like(positions, number),
                "place": positions,
                "length": lengths,
                **columns,
            }
        )

    def confirm(self, number: int, shard: Shard, hashed_passages: pa.Table) -> pa.Table:
        """Return the distinct n-grams of occurrences that fail the SHA-256 check, each with its minimum id in this shard."""
        digests = hashed_passages["phrase"].to_pylist()
        unmatched = _min_id_by_phrase(
            (ngram, shard.ids_at(position))
            for row, position, local_phrase in _iter_occurrences(shard, hashed_passages)
            if sha256(local_phrase).digest() != digests[row]
            for ngram in word_ngrams(local_phrase, self.window_words)
        )
        columns = {
            "first_id": pa.array(unmatched.values(), pa.int64()),
            "phrase": pa.array(unmatched.keys(), pa.binary()),
        }
        return pa.table({"shard": np.full(len(unmatched), number), **columns})

    def clean(self, _: int, shard: Shard, passages: pa.Table) -> pa.Table:
        """Remove duplicate occurrences of the given passages from the shard's documents.

        A passage that differs at a candidate position may still partially match, so its n-grams are searched individually.
        """
        phrases = passages["phrase"].to_pylist()
        ids = passages["first_id"].to_pylist()
        mismatched_rows = {
            row
            for row, _, local_phrase in _iter_occurrences(shard, passages)
            if local_phrase != phrases[row]
        }
        ngrams = (
            (ngram, ids[row])
            for row in mismatched_rows
            for ngram in word_ngrams(phrases[row], self.window_words)
        )
        first_ids = _min_id_by_phrase(chain(zip(phrases, ids), ngrams))
        is_removed = shard.covered(
            list(first_ids), np.fromiter(first_ids.values(), np.int64)
        )
        word_counts = {
            "n_words": shard.counts(slice(None)),
            "n_removed": shard.counts(is_removed),
        }
        passthrough = {name: shard.docs[name] for name in ("doc_id", "copies")}
        return pa.table(
            {
                **passthrough,
                **word_counts,
                "text": shard.texts(~is_removed).cast(pa.binary()),
            }
        )


def _iter_occurrences(
    shard: Shard, passages: pa.Table
) -> Iterator[tuple[int, int, bytes]]:
    """For each ``seen_at`` position, return the passage's row index, the position and the shard's phrase of that length."""
    seen_at = passages["seen_at"].combine_chunks()
    rows = pc.list_parent_indices(seen_at)
    positions = seen_at.flatten().to_numpy()
    return zip(
        rows.to_numpy(),
        positions,
        shard.phrases(positions, passages["length"].take(rows).to_numpy()),
    )


def _min_id_by_phrase(occurrences: Iterable[tuple[bytes, int]]) -> dict[bytes, int]:
    min_ids = {}
    for phrase, doc_id in occurrences:
        min_ids[phrase] = min(doc_id, min_ids.get(phrase, doc_id))
    return min_ids

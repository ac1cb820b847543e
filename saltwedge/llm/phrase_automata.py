"""Sliding-window hashing, phrase extraction and Aho-Corasick phrase matching over the words of a corpus shard."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saltwedge.llm.word_arrays import hash_words, find_run_starts, split_words

# Phrase bytes per automaton; further phrases go into another one. Each phrase byte takes about 70 bytes of memory.
AUTOMATON_BYTES = 2 << 20

_MATCH_BATCH_SIZE = 100_000
# Sized so that a batch of window hashes stays in the CPU cache while it is computed.
_WINDOW_BATCH_SIZE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = pa.scalar(b" ", pa.large_binary())


class Windows(NamedTuple):
    """Word windows of a shard, with duplicates listed separately.

    ``echoes`` holds the positions of duplicate windows and ``echoed`` those of their earlier occurrences.
    ``places`` and ``hashes`` hold the positions and hashes of all windows not in ``echoes``.
    """

    places: np.ndarray
    hashes: np.ndarray
    echoes: np.ndarray
    echoed: np.ndarray


class Shard:
    """Documents sorted by ``doc_id`` and ``text``. A position is a zero-based word index across the whole shard."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words, self.rows = split_words(self.docs["text"].combine_chunks())
        self._ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each position, with null ids mapped to the maximum int64."""
        return self._ids[self.rows[positions]]

    def windows(self, width: int) -> Windows:
        """Hash and deduplicate all windows of ``width`` words that lie within a single document."""
        encoded = self.words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        word_hashes = hash_words(encoded.dictionary.to_numpy(zero_copy_only=False))
        hashes = np.zeros(max(len(codes) - width + 1, 0), np.uint64)
        for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            batch_hashes = hashes[start : start + _WINDOW_BATCH_SIZE]
            batch_word_hashes = word_hashes[
                codes[start : start + len(batch_hashes) + width - 1]
            ]
            for offset in range(width):
                batch_hashes *= _ODD_MULTIPLIER
                batch_hashes += batch_word_hashes[offset : offset + len(batch_hashes)]
        positions = np.flatnonzero(self.rows[: len(hashes)] == self.rows[width - 1 :])
        duplicate_indices, first_indices = find_duplicate_hashes(hashes[positions])
        duplicates = positions[duplicate_indices]
        originals = positions[first_indices]
        is_match = np.all(
            [
                codes[offset:][duplicates] == codes[offset:][originals]
                for offset in range(width)
            ],
            axis=0,
        )
        positions = np.delete(positions, duplicate_indices[is_match])
        return Windows(
            positions, hashes[positions], duplicates[is_match], originals[is_match]
        )

    def phrases(self, positions: np.ndarray, lengths: np.ndarray) -> Iterator[bytes]:
        """Yield the phrases of ``lengths`` words starting at ``positions``, with a space around every word."""
        text, offsets = self._line
        return (
            text[start : end + 1]
            for start, end in zip(
                offsets[positions].tolist(), offsets[positions + lengths].tolist()
            )
        )

    def covered(self, phrases: list[bytes], first_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by a phrase match in a document after that phrase's first document.

        ``phrases`` must be distinct.
        """
        text, offsets = self._line
        lengths = np.array([phrase.count(b" ") - 1 for phrase in phrases])
        max_ends = np.zeros(len(self.words), np.int64)
        for automaton in _build_automata(phrases):
            for matches in batched(
                automaton.iter(text.decode("latin-1")), _MATCH_BATCH_SIZE
            ):
                end_offsets, phrase_ids = np.array(matches).T
                ends = np.searchsorted(offsets, end_offsets)
                starts = ends - lengths[phrase_ids]
                is_duplicate = (self.rows[starts] == self.rows[ends - 1]) & (
                    first_ids[phrase_ids] < self.ids_at(starts)
                )
                np.maximum.at(max_ends, starts[is_duplicate], ends[is_duplicate])
            automaton.clear()
        return np.maximum.accumulate(max_ends) > np.arange(len(max_ends))

    def counts(self, selection: np.ndarray | slice) -> np.ndarray:
        """Count the selected words in each document."""
        return np.bincount(self.rows[selection], minlength=len(self.docs))

    def texts(self, selection: np.ndarray) -> pa.Array:
        """Join each document's selected words with single spaces."""
        return _join_words(self.words.filter(selection), self.counts(selection))

    @cached_property
    def _line(self) -> tuple[bytes, np.ndarray]:
        """All words joined and surrounded by single spaces, and the byte offsets of those spaces."""
        text = b" %b " % _join_words(self.words, [len(self.words)])[0].as_py()
        return text, np.append(
            0, np.cumsum(pc.binary_length(self.words).to_numpy() + 1)
        )


def word_ngrams(phrase: bytes, width: int) -> Iterator[bytes]:
    """Yield each n-gram of ``width`` words in the phrase, with a leading and trailing space."""
    words = phrase.split()
    return (
        b" %b " % b" ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    )


def find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices of duplicate unsigned hashes, and the index of each one's first occurrence.

    The lowest bits of each hash are replaced by its index, since sorting plain integers is several times faster.
    """
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits
    keys <<= index_bits
    keys |= np.arange(len(hashes), dtype=np.uint32)
    keys.sort()
    duplicates = np.flatnonzero((keys[1:] ^ keys[:-1]) < 1 << index_bits) + 1
    run_starts = find_run_starts(duplicates - np.arange(len(duplicates)))
    originals = np.repeat(
        duplicates[run_starts] - 1, np.diff(run_starts, append=len(duplicates))
    )
    keys &= (1 << index_bits) - 1
    order = np.argsort(keys[duplicates])
    return keys[duplicates[order]].view(np.int64), keys[originals[order]].view(np.int64)


def _join_words(words: pa.Array, counts: Iterable[int]) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(np.append(0, np.cumsum(counts)), words), _SPACE
    )


def _build_automata(phrases: list[bytes]) -> Iterator[ahocorasick.Automaton]:
    """Yield Aho-Corasick automata that map matches to phrase indices. Matching on bytes keeps node fan-out small."""
    cumulative_bytes = np.cumsum([len(phrase) for phrase in phrases])
    for phrase_ids in np.split(
        np.arange(len(phrases)), find_run_starts(cumulative_bytes // AUTOMATON_BYTES)
    )[1:]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id in phrase_ids.tolist():
            automaton.add_word(phrases[phrase_id].decode("latin-1"), phrase_id)
        automaton.make_automaton()
        yield automaton

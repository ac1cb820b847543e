"""Tokenize text inside Spark tasks with the ``tokenizers`` library.

Many tokenizers encode each word independently. For those, a worker calls the library once per distinct word
and assembles full texts from the cached results, which produces the same ids several times faster.
"""

import os
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saltwedge.functions.values import ColumnOrName
from saltwedge.llm.expressions import text_or_empty

# Size limit of each worker's cache of words and token ids. Enough for over a million words.
MAX_CACHE_BYTES = 48 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PUNCTUATION = '.,;:!?")#$%&*'
_BATCH_BYTES = 4 << 20
# Per-word encoding is enabled only if it matches full-text encoding on this text.
_PROBE_TEXT = " ".join(
    [
        " The  quick\tBROWN fox,\n\njumps!? It's O'Neil's 12,345.60 (état) é ́x ΟΔΟΣ 東京 a\x0bb\x0cc\r\n",
        *(f"Word{mark} word{mark}{mark} {mark}" for mark in _PUNCTUATION),
    ]
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. The folder defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """Encodes full texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self.by_word = self._encode_by_word(pa.array([probe])).to_pylist() == [
            self._encode_whole(probe)
        ]

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches of a few megabytes of input. Texts must not be null."""
        batch_ids = pc.binary_length(texts).to_numpy().cumsum() // _BATCH_BYTES
        _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            batch = texts.slice(start, count).cast(pa.string())
            if self.by_word:
                yield self._encode_by_word(batch)
            else:
                yield pa.array(
                    map(self._encode_whole, batch.to_pylist()), _TOKEN_IDS_TYPE
                )
            # Arrow would otherwise retain over 100 MB of freed buffers in every worker.
            pa.default_memory_pool().release_unused()

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """Encode word by word. Words of ASCII letters are lowercased and looked up separately from trailing punctuation."""
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        stripped = pc.ascii_rtrim(dict_encoded.dictionary, _PUNCTUATION)
        is_ascii_alpha = pc.ascii_is_alpha(stripped)
        normalised = pc.if_else(is_ascii_alpha, pc.ascii_lower(stripped), words)
        punctuation = pc.if_else(
            is_ascii_alpha, pc.ascii_ltrim(words, ascii_letters), ""
        )
        pieces = pa.concat_arrays([normalised, punctuation]).dictionary_encode()
        interleaved = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        word_token_ids = _concat_lists(
            self._look_up(pieces.dictionary).take(interleaved),
            np.arange(len(words) + 1) * 2,
        )
        return _concat_lists(
            word_token_ids.take(dict_encoded.indices), word_lists.offsets
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        positions = pc.index_in(self._words, words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_hits, assume_unique=True
        )
        new_words = words.take(cache_misses)
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            is_ascii_alpha = word.isascii() and word.isalpha()
            return (
                [token.id for token in tokenize(word)]
                if is_ascii_alpha
                else self._encode_whole(word)
            )

        new_ids = pa.array(
            [encode_word(word) for word in new_words.to_numpy(zero_copy_only=False)],
            _TOKEN_IDS_TYPE,
        )
        token_ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return token_ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))


class BroadcastTokenizer:
    """A tokenizer definition, broadcast so that executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder. It is stored on the broadcast value, so its word cache is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    def count(self, text: ColumnOrName = "text") -> Column:
        """Return the number of tokens in the full text, or 0 for null."""

        @F.arrow_udf("int")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [ids.value_lengths() for ids in self.encoder().encode(texts)]
            )

        return token_count(text_or_empty(text))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)

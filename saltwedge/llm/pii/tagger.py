"""Train and apply a character-level BiLSTM-CRF (Lample and others, 2016).

The network reads a text in overlapping windows, many at once. Where two overlap, each character takes its
scores from the window in which it has more context. The CRF then finds the best path through the whole text,
so a span that crosses windows comes out once and in one piece.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.llm.pii import crf
from saltwedge.llm.pii.network import VOCAB_SIZE, ForwardPass, initial_weights
from saltwedge.llm.training import Weights, bounded_sample, minimise_with_adam

# The passages of labelled text that the tagger is fitted on, at most, and their length in characters.
MAX_TRAINING_PASSAGES = 20_000
PASSAGE_LENGTH = 96

# A window tags its core, and reads a margin on either side that belongs to its neighbours.
_CORE, _MARGIN = 448, 32
_WINDOW_BATCH_SIZE = 384
_PAD_SYMBOL = ord("\n")
_BATCH_PASSAGES = 48

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Tagger:
    """A trained model. Tag 0 is outside, and each of the ``kinds`` has a tag to begin and one to go on."""

    kinds: Sequence[str]
    weights: Weights

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """The kind, start and end of the spans in each whole text."""
        found = [[] for _ in texts]
        if not texts or not self.kinds:
            return found
        lengths = np.array([len(text) for text in texts])
        # A margin of padding after each text keeps the next one out of its windows.
        padded = -(-(lengths + _MARGIN) // _CORE) * _CORE
        starts = padded.cumsum() - padded
        stream = np.full(padded.sum() + 2 * _MARGIN, _PAD_SYMBOL, np.uint8)
        for start, text in zip(starts + _MARGIN, texts):
            stream[start : start + len(text)] = _symbols(text)

        places, scores = map(np.concatenate, zip(*self._undecided_scores(stream)))
        in_text = (
            places
            < (starts + lengths)[np.searchsorted(starts, places, side="right") - 1]
        )
        tags = crf.viterbi_decode(
            scores[in_text], places[in_text], self.weights["transitions"]
        )
        for kind, start, end in _tags_to_spans(places[in_text], tags):
            owner = np.searchsorted(starts, start, side="right") - 1
            found[owner].append(
                (self.kinds[kind], int(start - starts[owner]), int(end - starts[owner]))
            )
        return found

    def _undecided_scores(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score every character, and keep the places and scores of those that the CRF has to decide."""
        windows = sliding_window_view(stream, _CORE + 2 * _MARGIN)[::_CORE]
        for first in range(0, len(windows), _WINDOW_BATCH_SIZE):
            symbols = np.ascontiguousarray(
                windows[first : first + _WINDOW_BATCH_SIZE].T
            )
            scores = ForwardPass(self.weights, symbols, margin=_MARGIN).scores
            places = crf.candidate_positions(
                (scores[:, 0] - scores[:, 1:].max(axis=1)).T.ravel()
            )
            yield first * _CORE + places, scores[places % _CORE, :, places // _CORE]


def train_tagger(
    labelled: DataFrame,
    max_passages: int = MAX_TRAINING_PASSAGES,
    hidden: int = 10,
    steps: int = 1000,
) -> Tagger:
    """Fit a tagger on at most ``max_passages`` passages cut from rows of ``text`` and their ``spans``.

    Null texts are left out, and null spans mean none. Without any span, the tagger finds nothing.
    """
    overlapping = f"filter(spans, s -> s.kind IS NOT NULL AND s.end > at AND s.start < at + {PASSAGE_LENGTH})"
    passages = (
        labelled.filter("text != ''")
        .selectExpr(
            "text",
            "spans",
            f"explode(sequence(0, length(text) - 1, {PASSAGE_LENGTH})) AS at",
        )
        .select(
            F.expr(f"substr(text, at + 1, {PASSAGE_LENGTH}) AS text"),
            "at",
            F.expr(overlapping).alias("spans"),
        )
    )
    sample = (
        bounded_sample(passages, max_passages, "text", "at", "spans")
        .toArrow()
        .to_pylist()
    )
    kinds = sorted(
        {span["kind"] for passage in sample for span in passage["spans"] or []}
    )
    symbols = np.full((PASSAGE_LENGTH, len(sample)), _PAD_SYMBOL, np.uint8)
    tags = np.zeros((PASSAGE_LENGTH, len(sample)), np.uint8)
    for column, passage in enumerate(sample):
        symbols[: len(passage["text"]), column] = _symbols(passage["text"])
        for span in passage["spans"] or []:
            start = span["start"] - passage["at"]
            end = span["end"] - passage["at"]
            first_tag = 2 * kinds.index(span["kind"]) + 1
            tags[max(start, 0) : end, column] = first_tag + 1
            if start >= 0:
                tags[start, column] = first_tag
    return Tagger(
        kinds, _fit(symbols, tags, len(kinds), hidden, steps) if kinds else {}
    )


def _fit(
    symbols: np.ndarray, tags: np.ndarray, kinds: int, hidden: int, steps: int
) -> Weights:
    random = np.random.default_rng(0)
    weights = initial_weights(2 * kinds + 1, hidden, embedding=6, random=random)
    # Transitions start from the log of how often each tag follows another.
    follows = np.full((2 * kinds + 1,) * 2, 1e-3)
    np.add.at(follows, (tags[:-1], tags[1:]), 1)
    weights["transitions"] = np.log(
        follows / follows.sum(axis=1, keepdims=True)
    ).astype(np.float32)

    def gradients() -> Weights:
        crf.constrain_transitions(weights["transitions"])
        batch = random.integers(symbols.shape[1], size=_BATCH_PASSAGES)
        network = ForwardPass(weights, symbols[:, batch], training=True)
        d_scores, d_transitions = crf.loss_gradients(
            network.scores, tags[:, batch], weights["transitions"]
        )
        d_scores += crf.margin_loss_gradients(network.scores, tags[:, batch])
        return {**network.gradients(d_scores), "transitions": d_transitions}

    minimise_with_adam(weights, gradients, steps, rate=0.02)
    crf.constrain_transitions(weights["transitions"])
    return weights


def _symbols(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), VOCAB_SIZE - 1
    )


def _tags_to_spans(
    places: np.ndarray, tags: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """A span starts at a tag that begins one, after a gap, and where the kind changes."""
    places, tags = places[tags > 0], tags[tags > 0]
    kinds = (tags - 1) // 2
    firsts = np.flatnonzero(
        (tags % 2 == 1)
        | (np.diff(places, prepend=-2) > 1)
        | (np.diff(kinds, prepend=-1) != 0)
    )
    return zip(
        kinds[firsts],
        places[firsts],
        places[firsts] + np.diff(firsts, append=len(places)),
    )

"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is a sparse vector of hashed words, structural statistics and hashed metadata. Each feature has a
linear weight and a small latent factor vector, and pairwise interactions are dot products of those vectors. The
sum over all pairs is half of (the square of the sum minus the sum of the squares), so scoring takes linear time.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column
from saltwedge.llm.expressions import text_or_empty
from saltwedge.llm.training import Weights, bounded_sample, minimise_with_adam
from saltwedge.skew.joins import broadcast_if_small

# Maximum number of labelled documents used for training.
MAX_TRAINING_ROWS = 10_000

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 10

# Character classes whose ratios are used as structural statistics: uppercase, digits, punctuation, symbols, newlines.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\n",
)
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_NUM_FEATURES = _NUM_STATISTICS + WORD_BUCKETS + METADATA_BUCKETS
_METADATA_VALUE = 0.25
_BATCH_ROWS = 128


class DocumentFeatures(NamedTuple):
    """A document's raw structural ``statistics``, hashed feature indices (``features``) and their ``values``."""

    statistics: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Model weights (``bias``, ``linear`` and ``factors``) and the parameters for standardising the statistics."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    def vector(self, document: DocumentFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the document's sparse feature vector as (indices, values)."""
        z_scores = np.clip((document.statistics - self.centre) / self.spread, -6, 6)
        return np.concatenate(
            [np.arange(_NUM_STATISTICS), document.features]
        ), np.concatenate([z_scores, document.values])

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the log-odds of high quality for a sparse feature vector."""
        scaled_factors = self.weights["factors"][indices] * values[:, None]
        interactions = (
            np.square(scaled_factors.sum(axis=0)).sum()
            - np.square(scaled_factors).sum()
        ) / 2
        return (
            self.weights["bias"][0]
            + self.weights["linear"][indices] @ values
            + interactions
        )

    def score(self, document: DocumentFeatures) -> float:
        """Return the probability that the document is high quality."""
        return _sigmoid(self.margin(*self.vector(document)))


def extract_features(text: bytes, metadata: Sequence[int] = ()) -> DocumentFeatures:
    """Extract features from a full UTF-8 text and its metadata buckets. Word feature values are L2-normalised."""
    words = text.lower().split()
    lines = text.splitlines()
    num_words = max(len(words), 1)
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    buckets, bucket_counts = np.unique(hashes % WORD_BUCKETS, return_counts=True)
    trigrams = np.sort(hashes[:-2] << 30 ^ hashes[1:-1] << 15 ^ hashes[2:])
    char_ratios = (
        _CLASS_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    statistics = [
        *char_ratios,
        np.log(num_words),
        np.log1p(lengths.sum() / num_words),
        np.count_nonzero(lengths <= 3) / num_words,
        len(buckets) / num_words,
        bucket_counts.max(initial=0) / num_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    metadata_buckets = np.array(sorted(set(metadata)), np.int64)
    indices = _NUM_STATISTICS + np.concatenate(
        [buckets, WORD_BUCKETS + metadata_buckets]
    )
    values = np.concatenate(
        [
            np.sqrt(bucket_counts / num_words),
            np.full(len(metadata_buckets), _METADATA_VALUE),
        ]
    )
    return DocumentFeatures(
        np.array(statistics, np.float32),
        indices.astype(np.int32),
        values.astype(np.float32),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
) -> QualityModel:
    """Train the model on up to ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    ``metadata`` lists categorical columns of ``docs``; null is its own category. Other label values are ignored,
    and multiple labels for a document are averaged. With no valid labels, the model always predicts 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_rows,
        "doc_id",
    )
    examples = (
        docs.select("doc_id", *_inputs(metadata))
        .join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("text", "metadata")).alias("first"))
        .select("doc_id", "label", "first.*")
    )
    schema = "doc_id bigint, label double, statistics array<float>, features array<int>, values array<float>"
    table = examples.mapInArrow(_featurise_batches, schema).toArrow().sort_by("doc_id")
    columns = [table[name].to_numpy() for name in DocumentFeatures._fields]
    return _fit(
        [DocumentFeatures(*row) for row in zip(*columns)],
        table["label"].to_numpy(),
        rank,
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, metadata: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Add a ``score`` column in [0, 1], in a single pass over the full texts. ``metadata`` must match training.

    Null text is treated as empty, and rows with identical text and metadata get the same score. Empty input
    returns no rows, and an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", _score(docs, model, metadata))


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    metadata: Sequence[ColumnOrName] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows whose score from ``with_quality_score`` is at least ``threshold``, without adding columns."""
    return docs.filter(_score(docs, model, metadata) >= threshold)


def _inputs(metadata: Sequence[ColumnOrName]) -> list[Column]:
    hashes = [
        F.xxhash64(F.lit(index), as_column(column).cast("string"))
        for index, column in enumerate(metadata)
    ]
    buckets = F.array(
        *(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)
    ).cast("array<int>")
    return [text_or_empty().cast("binary").alias("text"), buckets.alias("metadata")]


def _iter_features(texts: pa.Array, metadata: pa.Array) -> Iterator[DocumentFeatures]:
    return (
        extract_features(text.as_py(), buckets)
        for text, buckets in zip(texts, metadata.to_pylist())
    )


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        feature_columns = dict(
            zip(
                DocumentFeatures._fields,
                zip(*_iter_features(batch["text"], batch["metadata"])),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                **feature_columns,
            }
        )


def _score(
    docs: DataFrame, model: QualityModel, metadata: Sequence[ColumnOrName]
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(
            map(
                QualityModel(**broadcast_model.value).score,
                _iter_features(texts, buckets),
            ),
            pa.float64(),
        )

    return quality_score(*_inputs(metadata))


def _sigmoid(logit: float) -> float:
    return (1 + np.tanh(logit / 2)) / 2


def _fit(
    documents: list[DocumentFeatures],
    labels: np.ndarray,
    rank: int,
    num_steps: int = 200,
) -> QualityModel:
    """Minimise the L2-regularised logistic loss. The penalty decreases with more labels, like a fixed prior."""
    weights = {
        "bias": np.zeros(1),
        "linear": np.zeros(_NUM_FEATURES),
        "factors": np.zeros((_NUM_FEATURES, rank)),
    }
    if not documents:
        return QualityModel(
            weights, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS)
        )
    statistics = np.stack([document.statistics for document in documents])
    model = QualityModel(
        weights, statistics.mean(axis=0), np.maximum(statistics.std(axis=0), 0.02)
    )
    rng = np.random.default_rng(0)
    weights["factors"] += rng.normal(0, 0.01, (_NUM_FEATURES, rank))
    l2_penalties = {
        "bias": 0.0,
        "linear": 1e-3 + 2 / len(labels),
        "factors": 1e-2 + 20 / len(labels),
    }

    def compute_gradients() -> Weights:
        gradients = {
            name: l2_penalties[name] * weight for name, weight in weights.items()
        }
        batch = rng.permutation(len(labels))[:_BATCH_ROWS]
        for row in batch:
            indices, values = model.vector(documents[row])
            error = (_sigmoid(model.margin(indices, values)) - labels[row]) / len(batch)
            scaled_factors = weights["factors"][indices] * values[:, None]
            gradients["bias"] += error
            gradients["linear"][indices] += error * values
            gradients["factors"][indices] += (
                error * values[:, None] * (scaled_factors.sum(axis=0) - scaled_factors)
            )
        return gradients

    minimise_with_adam(weights, compute_gradients, num_steps, rate=0.05)
    return model

"""Exact BM25 top-k search that uses bit-sliced signatures to prune most documents before scoring their text.

For each batch of queries:

1. Compute an upper bound on every document's score from weighted sums of the index's bit slices.
2. Score the few documents with the highest bounds exactly. The k-th best score becomes the pruning threshold.
3. Score every document whose bound meets the threshold exactly. No other document can be in the top k.

Scores are integers, so they do not depend on summation order. Given N documents with L terms in total, a term with
document frequency ``df`` has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. For term frequency ``tf`` in a document
of n terms, the weight is multiplied by ``10^9 tf div (1000 tf + 8m)``, where ``m = 10 + (90 n N div L)``.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.llm.expressions import text_or_empty
from saltwedge.llm.signatures import (
    SignatureBlock,
    build_index,
    encode_keyed_texts,
    compute_probe_hashes,
    terms_of,
)
from saltwedge.operators.frames import union_tables
from saltwedge.skew.groups import top_k_per_key
from saltwedge.skew.joins import null_safe_join, prefilter_by_batch
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.storage.scratch import materialise, materialise_as_parquet

DEFAULT_TOP_K = 10
# Number of terms per query batch sent to the tasks. A batch can exceed this by at most one query.
BATCH_TERMS = 20_000

# BM25 parameters: k1 in tenths and b in hundredths.
_K1, _B = 8, 90
_OVERFETCH_FACTOR = 3
_TERM_CHUNK_SIZE = 128
_CANDIDATE_SCHEMA = "query int, key bigint, bound bigint"


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer for a query batch. Holds each query's term weights and the corpus document and term counts."""

    queries: list[dict[bytes, int]]
    documents: int
    terms: int

    def scores(self, text: bytes, query_ids: list[int]) -> Iterator[int]:
        """Yield the exact score of a text for each of the given queries."""
        term_freqs = Counter(terms_of(text))
        norm = self._norm(term_freqs.total())
        for weights in (self.queries[query_id] for query_id in query_ids):
            yield sum(
                weights[term] * _tf_saturation(term_freqs[term], norm)
                for term in weights.keys() & term_freqs.keys()
            )

    def bounds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the query id, document keys and score upper bounds for each block and query."""
        chunks_by_query = [list(_chunk_terms(weights)) for weights in self.queries]
        for block in (
            SignatureBlock(**row) for batch in batches for row in batch.to_pylist()
        ):
            norms = np.array([self._norm(length) for length in block.lengths])
            tier_gains = np.diff(
                _tf_saturation(block.ceilings, norms), axis=0, prepend=0
            )
            for query_id, chunks in enumerate(chunks_by_query):
                slice_sums = sum(
                    weights @ block.may_hold(probes) for probes, weights in chunks
                )
                yield query_id, block.keys, (
                    slice_sums.astype(np.int64) * tier_gains
                ).sum(axis=0)

    def _norm(self, length: int) -> int:
        return 100 - _B + _B * length * self.documents // self.terms


def search(
    docs: DataFrame,
    queries: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    index: DataFrame | None = None,
    batch_terms: int = BATCH_TERMS,
) -> DataFrame:
    """Return the ``top_k`` documents for each query's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` is a stored ``build_index`` result for the same documents, and is built if omitted. Query terms are
    deduplicated, and rows with the same ``item_id``, including null, form one query. Only positive scores are
    ranked, so null and empty texts never match, and empty input returns no rows. Texts are never truncated.
    Ties are broken by ascending ``doc_id``, nulls last. Duplicate documents are counted and ranked once per
    occurrence. Other columns are ignored.
    """
    if top_k < 1:
        raise ValueError("top must be at least 1")
    index = materialise_as_parquet(build_index(docs)) if index is None else index
    blocks = index.filter("keys IS NOT NULL").select(
        "keys", "lengths", "top_counts", "slices"
    )
    num_docs, total_terms = (
        blocks.select(F.explode("lengths").alias("n"))
        .agg(F.count("n"), F.sum("n"))
        .first()
    )
    query_weights = with_exclusive_prefix_sum(
        _compute_term_weights(queries, index, num_docs),
        "before",
        F.array_size("weights"),
        ["item_id"],
    )
    query_weights = materialise(
        query_weights.withColumn("batch", F.expr(f"before DIV {batch_terms}"))
    )

    results = [
        query_weights.selectExpr("item_id", "0 AS rank", "0L AS score").limit(0),
        docs.select("doc_id").limit(0),
    ]
    for (batch_id,) in query_weights.select("batch").distinct().collect():
        batch = (
            query_weights.filter(F.col("batch") == batch_id)
            .select("item_id", "weights")
            .toArrow()
        )
        weights = [
            {entry["term"]: entry["weight"] for entry in query}
            for query in batch["weights"].to_pylist()
        ]
        top_docs = _search_batch(
            encode_keyed_texts(docs),
            blocks,
            _Scorer(weights, num_docs, total_terms),
            top_k,
        )
        item_lookup = docs.sparkSession.createDataFrame(
            pa.table({"query": range(len(batch)), "item_id": batch["item_id"]})
        )
        results.append(
            top_docs.join(item_lookup, "query").withColumnRenamed("place", "rank")
        )
    return union_tables(results).select("item_id", "rank", "doc_id", "score")


def _compute_term_weights(
    queries: DataFrame, index: DataFrame, num_docs: int
) -> DataFrame:
    """Compute the IDF ``weights`` for each item, keeping only terms that can contribute to a score."""

    @F.arrow_udf("array<binary>")
    def tokenise(texts: pa.Array) -> pa.Array:
        return pa.array(map(terms_of, texts.to_pylist()), pa.list_(pa.binary()))

    query_terms = queries.select(
        "item_id", F.explode(tokenise(text_or_empty().cast("binary"))).alias("term")
    ).distinct()
    doc_freqs = index.selectExpr(
        "inline(arrays_zip(terms, holders)) AS (term, holders)"
    )
    query_terms, doc_freqs = prefilter_by_batch(query_terms, doc_freqs, ["term"])
    idf = F.floor(1000 * F.ln(F.lit(2.0 * num_docs + 2) / (2 * F.sum("holders") + 1)))
    weights = doc_freqs.groupBy("term").agg(idf.alias("weight")).filter("weight > 0")
    entries = F.collect_list(F.struct("term", "weight")).alias("weights")
    return materialise(
        null_safe_join(query_terms, weights, ["term"]).groupBy("item_id").agg(entries)
    )


def _search_batch(
    texts: DataFrame, blocks: DataFrame, scorer: _Scorer, top_k: int
) -> DataFrame:
    num_candidates = _OVERFETCH_FACTOR * top_k
    candidates = blocks.mapInArrow(
        partial(_top_candidates_by_bound, scorer=scorer, count=num_candidates),
        _CANDIDATE_SCHEMA,
    )
    candidates = top_k_per_key(
        candidates, ["query"], [F.desc("bound"), "key"], num_candidates
    )
    thresholds = dict(
        _rank_candidates(texts, candidates, scorer, top_k)
        .filter(F.col("place") == top_k)
        .select("query", "score")
        .collect()
    )
    return _rank_candidates(
        texts,
        blocks.mapInArrow(
            partial(_prune_candidates, scorer=scorer, bars=thresholds),
            _CANDIDATE_SCHEMA,
        ),
        scorer,
        top_k,
    )


def _top_candidates_by_bound(
    batches: Iterator[pa.RecordBatch], scorer: _Scorer, count: int
) -> Iterator[pa.RecordBatch]:
    top_by_query = {}
    for query_id, keys, bounds in scorer.bounds(batches):
        merged = np.hstack(
            [top_by_query.get(query_id, np.empty((2, 0), np.int64)), [keys, bounds]]
        )
        top_by_query[query_id] = merged[:, np.argsort(merged[1])[-count:]]
    if top_by_query:
        yield pa.concat_batches(
            [
                _build_candidate_batch(query_id, *candidates)
                for query_id, candidates in top_by_query.items()
            ]
        )


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], scorer: _Scorer, bars: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    for query_id, keys, bounds in scorer.bounds(batches):
        if (meets_threshold := bounds >= bars.get(query_id, 1)).any():
            yield _build_candidate_batch(
                query_id, keys[meets_threshold], bounds[meets_threshold]
            )


def _build_candidate_batch(
    query_id: int, keys: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"query": np.full(len(keys), query_id, np.int32), "key": keys, "bound": bounds}
    )


def _rank_candidates(
    texts: DataFrame, candidates: DataFrame, scorer: _Scorer, top_k: int
) -> DataFrame:
    """Return each query's top candidates by exact score. Each text is fetched once for all queries that need it."""

    @F.arrow_udf("array<bigint>")
    def score_texts(texts: pa.Array, queries: pa.Array) -> pa.Array:
        exact_scores = (
            list(scorer.scores(text.as_py(), query_ids.as_py()))
            for text, query_ids in zip(texts, queries)
        )
        return pa.array(exact_scores, pa.list_(pa.int64()))

    queries_by_key = candidates.groupBy("key").agg(
        F.collect_set("query").alias("queries")
    )
    queries_by_key, texts = prefilter_by_batch(queries_by_key, texts, ["key"])
    scored = (
        null_safe_join(texts, queries_by_key, ["key"])
        .withColumn("scores", score_texts("text", "queries"))
        .selectExpr("doc_id", "inline(arrays_zip(queries, scores)) AS (query, score)")
        .filter("score > 0")
    )
    return top_k_per_key(
        scored, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], top_k
    )


def _chunk_terms(weights: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe hashes and weights of a query's terms in chunks, to bound memory use for long queries."""
    for terms in batched(weights, _TERM_CHUNK_SIZE):
        yield compute_probe_hashes(terms), np.array(
            [weights[term] for term in terms], float
        )


def _tf_saturation[Count: (int, np.ndarray)](count: Count, norm: Count) -> Count:
    return 1_000_000_000 * count // (1000 * count + _K1 * norm)

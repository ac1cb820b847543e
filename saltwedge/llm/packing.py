"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Chunks are placed largest first, each into the open sequence with the tightest fit. If none has enough capacity,
a new sequence is opened at the length with the lowest cost per token. Finally, each sequence is shrunk to the
cheapest length that fits its contents (Crainic et al., 2011). Only documents over the maximum length are split.

Best fit is sequential, so the corpus is partitioned into pools of consecutive documents that are packed in parallel.
Each pool holds a bounded number of tokens, and training order is preserved across pools.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.functions.values import ColumnOrName, as_column
from saltwedge.skew.joins import null_safe_join
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.storage.scratch import materialise

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_LAYOUT_SCHEMA = "doc_id bigint, doc_offset bigint, n_tokens bigint, sequence_id bigint, sequence_length bigint, offset bigint"


def sequence_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention: int = 32_768,
) -> dict[int, float]:
    """Return the cost of each sequence length, in tokens: a fixed overhead plus per-token and attention costs.

    ``attention`` is the length at which attention costs as much as the rest of the model.
    """
    return {length: overhead + length * (1 + length / attention) for length in lengths}


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks by best-fit decreasing, returning each chunk's sequence id and offset, and each sequence's length."""
    sequence_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    used_tokens, open_sequences, remaining = [], [], sum(sizes)
    for chunk_index in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[chunk_index]
        best_fit = bisect_left(open_sequences, (size, 0))
        if best_fit < len(open_sequences):
            capacity, sequence_id = open_sequences.pop(best_fit)
        else:
            _, capacity = min(
                (cost / min(length, remaining), length)
                for length, cost in costs.items()
                if length >= size
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids[chunk_index], offsets[chunk_index] = (
            sequence_id,
            used_tokens[sequence_id],
        )
        used_tokens[sequence_id] += size
        remaining -= size
        if capacity > size:
            insort(open_sequences, (capacity - size, sequence_id))
    lengths = [
        min((cost, length) for length, cost in costs.items() if length >= used)[1]
        for used in used_tokens
    ]
    return sequence_ids, offsets, lengths


def pack_documents(
    docs: DataFrame,
    size: ColumnOrName,
    costs: Mapping[int, float] | None = None,
    order: Sequence[ColumnOrName] = (),
    pool_sequences: int = 256,
) -> DataFrame:
    """Return the packing layout, with one row per document chunk.

    A chunk is the ``n_tokens`` tokens starting at ``doc_offset`` in document ``doc_id``. It is placed at ``offset``
    in sequence ``sequence_id`` of length ``sequence_length``. Sequence ids increase with ``order``, with ``doc_id``
    as the tiebreaker, but are not consecutive. ``costs`` maps each allowed length to its cost, and ``pool_sequences``
    is the pool size in maximum-length sequences. The result does not depend on how the documents are partitioned.

    Rows whose ``size`` is null or not positive are skipped. Duplicate rows are each packed, null ids are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    costs = sequence_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    pool_tokens = pool_sequences * max_length
    sort_keys = {f"order_{i}": as_column(key) for i, key in enumerate(order)}
    columns = sort_keys | {
        "doc_id": F.col("doc_id").cast("bigint"),
        "size": as_column(size).cast("bigint"),
    }
    chunks = (
        materialise(
            docs.select(*(value.alias(name) for name, value in columns.items()))
        )
        .filter("size > 0")
        .withColumn(
            "doc_offset", F.expr(f"explode(sequence(0L, size - 1, {max_length}))")
        )
        .withColumn("n_tokens", F.expr(f"least(size - doc_offset, {max_length})"))
    )
    with_offsets = with_exclusive_prefix_sum(
        chunks, "before", F.col("n_tokens"), [*columns, "doc_offset"]
    )
    pooled = with_offsets.selectExpr(
        "doc_id",
        "doc_offset",
        "n_tokens",
        "before",
        f"before DIV {pool_tokens} AS pool",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("before")
        sequence_ids, offsets, lengths = map(
            np.array, pack_best_fit(pool["n_tokens"].to_pylist(), costs)
        )
        # Identify each sequence by the global token offset of its earliest chunk to preserve order.
        _, first_indices = np.unique(sequence_ids, return_index=True)
        return (
            pool.select(["doc_id", "doc_offset", "n_tokens"])
            .append_column(
                "sequence_id", pool["before"].take(first_indices[sequence_ids])
            )
            .append_column("sequence_length", pa.array(lengths[sequence_ids]))
            .append_column("offset", pa.array(offsets))
        )

    return pooled.groupBy("pool").applyInArrow(pack_pool, _LAYOUT_SCHEMA)


def assemble_sequences(
    layout: DataFrame, tokens: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's padded ``token_ids`` and the start ``offsets`` of its chunks.

    ``tokens`` must have one row of ``token_ids`` per ``doc_id`` in the layout; the join is null-safe. A chunk with
    missing tokens fails the job, since it would shift all later chunks in the sequence from their offsets.
    """
    ids = F.expr("slice(token_ids, int(doc_offset) + 1, int(n_tokens))")
    length_error = F.raise_error(
        F.format_string("document %s has fewer tokens than the layout places", "doc_id")
    )
    validated_ids = F.when(F.array_size(ids) == F.col("n_tokens"), ids).otherwise(
        length_error
    )
    chunks = null_safe_join(
        layout, tokens.select("doc_id", "token_ids"), ["doc_id"], "left"
    ).select("sequence_id", "sequence_length", "offset", validated_ids.alias("ids"))
    padding = f"array_repeat({pad_id}, int(sequence_length) - array_size(flatten(pieces.ids)))"
    return (
        chunks.groupBy("sequence_id", "sequence_length")
        .agg(F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            f"concat(flatten(pieces.ids), {padding}) AS token_ids",
            "pieces.offset AS offsets",
        )
    )

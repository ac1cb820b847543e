"""Exact near-duplicate detection for embeddings using a subspace pigeonhole join (no false positives or negatives).

Vectors are rotated and split into low-dimensional blocks, and each block is range-joined using its share of the
squared distance threshold; see ``subspaces``. A vector is assigned to several cells per block, so the join runs in
two passes. The filter pass shuffles only compact codes and finds the cells where a vector has a candidate match.
The verification pass shuffles the full vector to just those cells and checks cosine similarity in double precision.

A pair is counted only in the first block that matches it, so candidates are deduplicated without a shuffle. Tasks
emit link counts and a spanning forest, whose size does not depend on the number of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.llm.linking import UnionFind, with_component_id
from saltwedge.llm.subspaces import (
    MAX_BLOCK_SIZE,
    Block,
    rotate_and_quantise,
    split_blocks,
    unit_vectors,
    within,
)
from saltwedge.llm.training import bounded_sample
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.skew.partitions import fan_out
from saltwedge.storage.scratch import materialise

MIN_COSINE = 0.95
# Maximum number of vector components sampled to fit the cells. Cell boundaries affect only performance.
MAX_SAMPLE_VALUES = 1 << 24

_SAMPLE_ROWS_PER_CELL = 256
_CHUNKS_PER_CELL = 8
_CELL_KEY = ["dimension", "block", "cell"]
_TASK_KEY = [*_CELL_KEY, "low_tile", "high_tile"]
_CHUNK_SCHEMA = (
    "dimension bigint, block bigint, cell bigint, size bigint, members binary"
)
_ASSIGNMENT_SCHEMA = (
    ", ".join(f"{name} bigint" for name in [*_TASK_KEY, "tile", "node"])
    + ", is_home boolean"
)
_LINK_SCHEMA = "node bigint, other bigint, links bigint"

SplitTrees = dict[tuple[int, int], np.ndarray]


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_size: int = 8,
    cell_rows: int = 16_384,
) -> DataFrame:
    """Return the ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Two rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine``. The component id
    is the smallest id in the connected component, and the row with that id is kept. Vectors that are null, empty
    or zero, or have a null or non-finite element or a null id, are never linked; nor are vectors of different
    dimensions. Duplicate rows are linked like any identical vectors, rows that share only an id are linked
    independently, and other columns are ignored. Empty input returns no rows.

    Identical vectors are deduplicated before the join, and results are joined back on a 128-bit digest. Each cell
    is the home cell of about ``cell_rows`` vectors. Skewed cells are split into tiles, so that no task holds much
    more than four times that many.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    if not 1 <= block_size <= MAX_BLOCK_SIZE:
        raise ValueError(f"block_size must be from 1 to {MAX_BLOCK_SIZE}")
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    rows = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", f"IF({is_valid}, embedding, NULL) AS vector"
    )
    rows = rows.withColumn(
        "digest", F.expr("struct(xxhash64(1, vector), xxhash64(2, vector))")
    )
    vectors = _distinct_vectors(rows)
    task_links = _find_links(
        vectors, _PigeonholeJoin(min_cosine, block_size), cell_rows
    )

    link_counts = task_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = vectors.select("node", "digest", "first_id", "copies")
    linked = nodes.join(prepare_lookup_table(link_counts), "node", "left").filter(
        "copies > 1 OR links > 0"
    )
    components = prepare_lookup_table(
        with_component_id(linked, task_links.filter("node != other"))
    )
    return (
        null_safe_join(rows, components, ["digest"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


@dataclass(frozen=True)
class _PigeonholeJoin:
    """The executor-side steps of the pigeonhole join."""

    min_cosine: float
    block_size: int

    def blocks(self, dimension: int) -> list[Block]:
        return split_blocks(dimension, self.block_size, self.min_cosine)

    def route(
        self, batch: pa.RecordBatch, split_trees: SplitTrees
    ) -> Iterator[pa.RecordBatch]:
        """Assign vectors of one dimension to cells, yielding a chunk of encoded ``members`` per block and cell."""
        nodes = batch["node"].to_numpy()
        coordinates = _decode_coordinates(batch)
        dimension = coordinates.shape[1]
        for block_id, block in enumerate(self.blocks(dimension)):
            indices, cells, is_home = block.route(
                coordinates, split_trees.get((dimension, block_id), np.zeros(1))
            )
            members = np.empty(len(indices), _member_dtype(block))
            members["node"], members["is_home"] = nodes[indices], is_home
            members["code"] = coordinates[:, block.code_columns][indices]
            cell_ids, sizes = np.unique(cells, return_counts=True)
            chunks = [
                chunk.tobytes()
                for chunk in np.split(members[np.argsort(cells)], sizes.cumsum()[:-1])
            ]
            key_columns = {
                "dimension": np.full_like(cell_ids, dimension),
                "block": np.full_like(cell_ids, block_id),
            }
            yield pa.record_batch(
                {**key_columns, "cell": cell_ids, "size": sizes, "members": chunks}
            )

    def screen(self, chunks: pa.Table) -> pa.Table:
        """Return assignments for the members that have a candidate match in this tile pair."""
        task_key = {name: chunks[name][0].as_py() for name in _TASK_KEY}
        block = self.blocks(task_key["dimension"])[task_key["block"]]
        members = np.frombuffer(
            b"".join(chunks["members"].to_numpy()), _member_dtype(block)
        )
        tiles = np.repeat(chunks["tile"].to_numpy(), chunks["size"].to_numpy())
        key_columns = {
            name: np.full_like(tiles, value) for name, value in task_key.items()
        }
        assignments = pa.table(
            {
                **key_columns,
                "tile": tiles,
                **{name: members[name].copy() for name in ("node", "is_home")},
            }
        )
        codes = members["code"]
        has_candidate = np.zeros(len(members), bool)
        for left, right, pair_mask in _candidate_pairs(
            assignments, block, codes[:, : block.size]
        ):
            pair_mask &= within(codes[left], codes[right], block.code_budget)
            has_candidate[left[pair_mask.any(axis=1)]] = has_candidate[
                right[pair_mask.any(axis=0)]
            ] = True
        return assignments.filter(has_candidate)

    def verify(self, candidates: pa.Table) -> pa.Table:
        """Verify a tile pair, returning each linked ``node`` with its matching row count and its root as ``other``."""
        nodes = candidates["node"].to_numpy()
        copies = candidates["copies"].to_numpy()
        coordinates = _decode_coordinates(candidates)
        normalised = unit_vectors(_to_matrix(candidates["vector"]))
        *earlier_blocks, block = self.blocks(coordinates.shape[1])[
            : candidates["block"][0].as_py() + 1
        ]
        link_counts = np.zeros(len(nodes), np.int64)
        union_find = UnionFind(len(nodes))
        for left, right, pair_mask in _candidate_pairs(
            candidates, block, coordinates[:, block.columns]
        ):
            for earlier_block in earlier_blocks:
                if pair_mask.any():
                    points = coordinates[:, earlier_block.columns]
                    pair_mask &= ~within(
                        points[left], points[right], earlier_block.budget
                    )
            if pair_mask.any():
                rows, cols = np.nonzero(
                    pair_mask
                    & (normalised[left] @ normalised[right].T >= self.min_cosine)
                )
                np.add.at(link_counts, left[rows], copies[right[cols]])
                np.add.at(link_counts, right[cols], copies[left[rows]])
                union_find.link(left[rows], right[cols])
        return pa.table(
            {"node": nodes, "other": nodes[union_find.roots], "links": link_counts}
        ).filter(link_counts > 0)


def _candidate_pairs(
    assignments: pa.Table, block: Block, points: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Range-join a task's two tiles, yielding each pair once if at least one member is in its home cell."""
    is_home = assignments["is_home"].to_numpy()
    tiles = assignments["tile"].to_numpy()
    low = assignments["low_tile"][0].as_py()
    high = assignments["high_tile"][0].as_py()
    for left_tile, right_tile in {(low, high), (high, low)}:
        home_rows = np.flatnonzero(is_home & (tiles == left_tile))
        other_rows = np.flatnonzero(tiles == right_tile)
        for rows, cols, pair_mask in block.range_join(
            points[home_rows], points[other_rows]
        ):
            left, right = home_rows[rows], other_rows[cols]
            yield left, right, pair_mask & (~is_home[right] | (left[:, None] < right))


def _member_dtype(block: Block) -> np.dtype:
    return np.dtype(
        [("node", "<i8"), ("is_home", "?"), ("code", "i1", (len(block.code_columns),))]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _decode_coordinates(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(rows["coordinates"].to_numpy(zero_copy_only=False)), np.int8
    ).reshape(len(rows), -1)


def _split_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[pa.RecordBatch | pa.Table]:
    return (
        rows.filter(pc.equal(rows["dimension"], dimension))
        for dimension in pc.unique(rows["dimension"])
    )


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate valid vectors, adding ``copies``, ``first_id``, rotated ``coordinates`` and a unique ``node`` id."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _split_by_dimension(batch):
                coordinates = [
                    row.tobytes()
                    for row in rotate_and_quantise(_to_matrix(group["vector"]))
                ]
                yield group.append_column(
                    "coordinates", pa.array(coordinates, pa.binary())
                )

    distinct = (
        rows.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.array_size("vector").alias("dimension"),
        )
    )
    rotated = distinct.mapInArrow(
        rotate, f"{distinct.schema.toDDL()}, coordinates binary"
    )
    return materialise(rotated.withColumn("node", F.monotonically_increasing_id()))


def _find_links(vectors: DataFrame, join: _PigeonholeJoin, cell_rows: int) -> DataFrame:
    """Run the filter and verification passes, returning one row per ``node`` and task that found ``links`` for it."""
    chunks = fan_out(
        _replicate_to_tile_pairs(
            _build_cell_chunks(vectors, join, cell_rows), 2 * cell_rows
        ),
        *_TASK_KEY,
    )
    assignments = chunks.groupBy(*_TASK_KEY).applyInArrow(
        lambda group: join.screen(group), _ASSIGNMENT_SCHEMA
    )
    candidates = vectors.select("node", "copies", "vector", "coordinates").join(
        prepare_lookup_table(assignments), "node"
    )
    return materialise(
        fan_out(candidates, *_TASK_KEY)
        .groupBy(*_TASK_KEY)
        .applyInArrow(lambda group: join.verify(group), _LINK_SCHEMA)
    )


def _fit_split_trees(
    vectors: DataFrame, join: _PigeonholeJoin, cell_rows: int
) -> SplitTrees:
    """Fit a split tree for each dimension and block. Dimensions missing from the sample use a single cell."""
    count, max_dimension = vectors.agg(F.count("*"), F.max("dimension")).first()
    sample_size = min(
        MAX_SAMPLE_VALUES // (max_dimension or 1),
        _SAMPLE_ROWS_PER_CELL * (count // cell_rows + 4),
    )
    sample = bounded_sample(
        vectors.select("dimension", "coordinates"), sample_size, "coordinates"
    ).toArrow()
    split_trees = {}
    for rows in _split_by_dimension(sample):
        coordinates = _decode_coordinates(rows)
        num_cells = min(len(rows), max(4, count * len(rows) / len(sample) / cell_rows))
        for block_id, block in enumerate(join.blocks(coordinates.shape[1])):
            split_trees[coordinates.shape[1], block_id] = block.fit_cuts(
                coordinates, ceil(log2(num_cells))
            )
    return split_trees


def _build_cell_chunks(
    vectors: DataFrame, join: _PigeonholeJoin, cell_rows: int
) -> DataFrame:
    """Group vector codes by block and cell, in chunks much smaller than a cell."""
    split_trees = vectors.sparkSession.sparkContext.broadcast(
        _fit_split_trees(vectors, join, cell_rows)
    )
    chunk_rows = ceil(cell_rows / _CHUNKS_PER_CELL)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                for rows in _split_by_dimension(batch.slice(start, chunk_rows)):
                    yield from join.route(rows, split_trees.value)

    return materialise(
        vectors.select("node", "dimension", "coordinates").mapInArrow(
            route, _CHUNK_SCHEMA
        )
    )


def _replicate_to_tile_pairs(chunks: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each chunk to a ``tile`` of its cell and replicate it to every tile pair that includes that tile.

    A task processes two tiles, so cells that fit in two tiles are not split.
    """
    skewed_cells = (
        chunks.groupBy(*_CELL_KEY)
        .agg(F.ceil(F.sum("size") / tile_rows).alias("tiles"))
        .filter("tiles > 2")
    )
    return (
        chunks.join(prepare_lookup_table(skewed_cells), _CELL_KEY, "left")
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(members), tiles) AS tile",
            "explode(sequence(0L, tiles - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        )
        .drop("tiles", "partner")
    )

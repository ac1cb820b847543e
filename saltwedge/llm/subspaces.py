"""Geometry for the pigeonhole join: rotated coordinate blocks, k-d tree partitioning and per-cell range joins.

If two unit vectors are within a given squared distance, then in at least one coordinate block they are within
that block's proportional share of it. Each coordinate is clipped and quantised to one byte. Clipping can only
reduce distances, and the per-block thresholds are padded by the maximum rounding error. Quantisation therefore
causes no false negatives, and every task computes identical block distances.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Up to this block size, squared distances between codes are exact integers in float32.
MAX_BLOCK_SIZE = 64

# Root mean square of a scaled vector's coordinates. An int8 can hold three times this value.
_SCALE = 40
_CODE_BLOCKS = 3
_ROW_BATCH_SIZE = 128


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, avoiding overflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate_and_quantise(vectors: np.ndarray) -> np.ndarray:
    """Apply a fixed rotation that spreads variance evenly across coordinates, then quantise to int8.

    The rotation uses random sign flips and the Hartley transform, which is orthogonal for any dimension.
    """
    signs = np.random.default_rng(0).choice([-1.0, 1.0], vectors.shape[1])
    spectrum = np.fft.fft(unit_vectors(vectors) * signs)
    return (
        np.rint((spectrum.real - spectrum.imag) * _SCALE)
        .clip(-127, 127)
        .astype(np.int8)
    )


def within(left: np.ndarray, right: np.ndarray, max_sq_dist: int) -> np.ndarray:
    """Return a pairwise mask of the left and right points whose squared distance is at most ``max_sq_dist``."""
    return _augment_left(left) @ _augment_right(right).T <= max_sq_dist


@dataclass(frozen=True)
class Block:
    """A subspace of coordinate ``columns``, in which two rows within squared distance ``budget`` are candidates.

    A row's code consists of the ``code_columns``: the block's columns followed by a few more. A partial distance is
    a lower bound on the full distance, so candidates whose codes are not within ``code_budget`` cannot match.
    """

    columns: slice
    budget: int
    code_columns: np.ndarray
    code_budget: int

    @property
    def size(self) -> int:
        """The number of columns in the block."""
        return self.columns.stop - self.columns.start

    def range_join(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all candidate pairs in this block as batches of left indices, right indices and a match mask.

        The left points are split in half recursively. Each half keeps only the right points whose squared distance
        to its bounding box is within ``budget``.
        """
        augmented_left = _augment_left(left)
        augmented_right = _augment_right(right)
        right_by_axis = right.T.astype(np.int32, order="C")

        def search_subtree(
            left_rows: np.ndarray,
            right_rows: np.ndarray,
            sq_dists: np.ndarray,
            bbox: dict,
        ) -> Iterator:
            if len(left_rows) <= _ROW_BATCH_SIZE:
                in_range = (
                    augmented_left[left_rows]
                    @ augmented_right.take(right_rows, axis=0).T
                    <= self.budget
                )
                matched = np.flatnonzero(in_range.any(axis=0))
                yield left_rows, right_rows[matched], in_range.take(matched, axis=1)
                return
            axis = left[left_rows].var(axis=0).argmax()
            values = right_by_axis[axis].take(right_rows)
            off_axis_sq_dists = (
                sq_dists - np.square(values - values.clip(*bbox[axis]))
                if axis in bbox
                else sq_dists
            )
            for child_rows in np.array_split(
                left_rows[np.argsort(left[left_rows, axis], kind="stable")], 2
            ):
                bounds = left[child_rows[[0, -1]], axis].astype(np.int32)
                child_sq_dists = off_axis_sq_dists + np.square(
                    values - values.clip(*bounds)
                )
                candidates = np.flatnonzero(child_sq_dists <= self.budget)
                yield from search_subtree(
                    child_rows,
                    right_rows[candidates],
                    child_sq_dists[candidates],
                    bbox | {axis: bounds},
                )

        return search_subtree(
            np.arange(len(left)),
            np.arange(len(right)),
            np.zeros(len(right), np.int32),
            {},
        )

    def fit_cuts(self, sample: np.ndarray, depth: int) -> np.ndarray:
        """Fit a k-d tree's median splits in heap order: node n has children 2n and 2n + 1, and the leaves are cells."""
        points = sample[:, self.columns]
        splits = np.zeros(2**depth)
        nodes = np.ones(len(points), int)
        for level in range(depth):
            values = points[:, level % points.shape[1]]
            order = np.lexsort([values, nodes])
            non_empty_nodes, starts, counts = np.unique(
                nodes[order], return_index=True, return_counts=True
            )
            splits[non_empty_nodes] = values[order[starts + counts // 2]] - 0.5
            nodes = 2 * nodes + (values > splits[nodes])
        return splits

    def route(
        self, coordinates: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign rows to cells, returning row indices, cell ids and whether each cell is the row's home cell.

        Each row goes to the cell that contains it (its home cell) and is replicated to higher-numbered cells within
        ``budget``. Each candidate pair is therefore co-located exactly once in a home cell of either row.
        """
        points = coordinates[:, self.columns]
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        sq_dists = np.zeros(points.shape)
        for level in range(len(splits).bit_length() - 1):
            axis = level % points.shape[1]
            offsets = points[rows, axis] - splits[nodes]
            sibling_sq_dists = sq_dists.copy()
            sibling_sq_dists[:, axis] = np.maximum(
                sibling_sq_dists[:, axis], np.square(offsets)
            )
            should_replicate = sibling_sq_dists.sum(axis=1) <= self.budget
            nodes = 2 * nodes + (offsets > 0)
            rows = np.concatenate([rows, rows[should_replicate]])
            nodes = np.concatenate([nodes, nodes[should_replicate] ^ 1])
            sq_dists = np.concatenate([sq_dists, sibling_sq_dists[should_replicate]])
        home_cells = nodes[rows]
        keep_mask = nodes >= home_cells
        return rows[keep_mask], nodes[keep_mask], (nodes == home_cells)[keep_mask]


def split_blocks(dimension: int, block_size: int, min_cosine: float) -> list[Block]:
    """Split coordinates into consecutive blocks of at most ``block_size``, each with a squared distance threshold."""

    def compute_threshold(num_dims: int, num_rounded_dims: int) -> int:
        return (
            int(
                (
                    _SCALE * np.sqrt(2 * (1 - min_cosine) * num_dims)
                    + np.sqrt(num_rounded_dims)
                )
                ** 2
            )
            + 1
        )

    def build_block(start: int) -> Block:
        size = min(block_size, dimension - start)
        code_columns = (
            start + np.arange(min(_CODE_BLOCKS * block_size, dimension))
        ) % dimension
        return Block(
            slice(start, start + size),
            compute_threshold(size, size),
            code_columns,
            compute_threshold(dimension, len(code_columns)),
        )

    return [build_block(start) for start in range(0, dimension, block_size)]


def _augment_left(points: np.ndarray) -> np.ndarray:
    """Augment points so that their dot product with ``_augment_right`` rows is the squared distance."""
    points = points.astype(np.float32)
    return np.column_stack(
        [-2 * points, np.square(points).sum(axis=1), np.ones(len(points), np.float32)]
    )


def _augment_right(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float32)
    return np.column_stack(
        [points, np.ones(len(points), np.float32), np.square(points).sum(axis=1)]
    )

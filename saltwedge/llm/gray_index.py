"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order index (Tang et al., 2015).

When sorted by Gray code rank, neighbouring fingerprints share most leading bits. Consecutive ranges form the
nodes of a tree, and each node stores two bitmasks: the bits set in all its members (``ones``) and the bits clear
in all of them (``zeros``). Conflicts between the masks of two nodes give a lower bound on the Hamming distance
between their members. Masks only gain bits with depth, so a node pair with too many conflicts can be pruned.

Near the root, masks have too few bits to prune well, so the index builds two trees, each sorted with a different
32-bit half first. A matching pair has at most half of its differing bits in one of the halves, so each tree can
apply half the threshold to its leading half and start pruning at the top.

The sorted fingerprints are split into pages of bounded size. Each tree level above the pages is a DataFrame
traversed with joins; the subtrees within a page pair are traversed by the task that processes it. The search
is exact, and large clusters of similar fingerprints are spread across as many pages as needed.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwedge.llm.linking import UnionFind
from saltwedge.skew.ordering import with_exclusive_prefix_sum
from saltwedge.skew.partitions import fan_out
from saltwedge.storage.scratch import materialise

# Maximum number of fingerprints per page. A full page takes 4 MB.
MAX_PAGE_SIZE = 1 << 19

_LOW_32_BITS_MASK = 2**32 - 1
_UPPER_FAN_OUT = 32
_PAGE_FAN_OUT = 4
_PAIR_BATCH_SIZE = 4096


def gray_rank(code: Column) -> Column:
    """Return the Gray code rank of a 64-bit value, minus 2**63 so that it sorts correctly as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint`` and is read several times.
    """
    count = fingerprints.count()
    page_size = min(max_page_size, count // _UPPER_FAN_OUT + 1)
    swapped = F.expr("shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32)")
    code = F.when(F.col("half") == _LOW_32_BITS_MASK, swapped).otherwise(
        F.col("fingerprint")
    )
    replicated = fingerprints.select(
        "fingerprint",
        F.explode(F.lit([_LOW_32_BITS_MASK, ~_LOW_32_BITS_MASK])).alias("half"),
    )
    pages = materialise(
        with_exclusive_prefix_sum(
            replicated.withColumn("gray", gray_rank(code)),
            "rank",
            F.lit(1),
            ["gray"],
            by=["half"],
        )
        .groupBy("half", F.expr(f"rank DIV {page_size}").alias("id"))
        .agg(
            F.expr("bit_and(fingerprint) AS ones"),
            F.expr("bit_and(~fingerprint) AS zeros"),
            F.expr(
                "sort_array(collect_list(struct(gray, fingerprint))).fingerprint AS members"
            ),
        )
    )
    pairs = _with_members(
        _candidate_node_pairs(
            pages.drop("members"), ceil(count / page_size), max_distance
        ),
        pages,
    )
    return pairs.mapInArrow(
        partial(_link_pages, max_distance=max_distance), "node bigint, other bigint"
    ).distinct()


def _candidate_node_pairs(nodes: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Return the node id pairs (``left <= right``) that may contain a match, given ``count`` nodes per tree."""
    parents = nodes.groupBy(
        "half", F.expr(f"id DIV {_UPPER_FAN_OUT}").alias("parent")
    ).agg(
        F.expr("bit_and(ones) AS ones"),
        F.expr("bit_and(zeros) AS zeros"),
        F.expr("collect_list(struct(id, ones, zeros)) AS members"),
    )
    parents = parents.withColumnRenamed("parent", "id")
    if count > _UPPER_FAN_OUT:
        parents = materialise(parents)
        parent_id_pairs = _candidate_node_pairs(
            parents.drop("members"), ceil(count / _UPPER_FAN_OUT), max_distance
        )
        parent_pairs = _with_members(parent_id_pairs, parents)
    else:
        parent_pairs = parents.selectExpr(
            "half", "members AS left_members", "members AS right_members"
        )
    conflicts = "((a.ones & b.zeros) | (a.zeros & b.ones))"
    in_range = f"bit_count({conflicts}) <= {max_distance} AND bit_count({conflicts} & half) <= {max_distance // 2}"
    candidate_ids = f"filter(right_members, b -> a.id <= b.id AND {in_range}).id"
    children = parent_pairs.selectExpr(
        "half", "explode(left_members) AS a", "right_members"
    )
    return children.selectExpr(
        "half", "a.id AS left", f"explode({candidate_ids}) AS right"
    )


def _with_members(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        members = nodes.select(
            "half", F.col("id").alias(side), F.col("members").alias(f"{side}_members")
        )
        pairs = fan_out(pairs, "half", side).join(members.hint("merge"), ["half", side])
    return pairs


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        half_masks = batch["half"].to_numpy().view(np.uint64)
        for half_mask, *page_pair in zip(
            half_masks, batch["left_members"], batch["right_members"]
        ):
            left, right = (page.values.to_numpy() for page in page_pair)
            fingerprints = np.concatenate([left, right])
            union_find = UnionFind(len(fingerprints))
            for left_indices, right_indices in find_hamming_pairs(
                left, right, max_distance, half_mask
            ):
                union_find.link(left_indices, len(left) + right_indices)
            non_root = fingerprints != fingerprints[union_find.roots]
            yield pa.record_batch(
                {
                    "node": fingerprints[non_root],
                    "other": fingerprints[union_find.roots[non_root]],
                }
            )


def find_hamming_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, half_mask: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for the fingerprints in two pages that are within ``max_distance``.

    Pairs that differ by more than half of that distance in the ``half_mask`` bits are left to the other tree.
    """
    height = 1
    while _PAGE_FAN_OUT**height < max(len(left), len(right)):
        height += 1
    levels = list(zip(_levels(left, height), _levels(right, height)))

    def descend(
        level: int, a_nodes: np.ndarray, b_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(a_nodes), _PAIR_BATCH_SIZE):
            a, b = (
                a_nodes[start : start + _PAIR_BATCH_SIZE],
                b_nodes[start : start + _PAIR_BATCH_SIZE],
            )
            a_ones, a_zeros = (
                bits.take(a, axis=1)[:, None] for bits in levels[level][0]
            )
            b_ones, b_zeros = (bits.take(b, axis=1)[None] for bits in levels[level][1])
            conflicts = a_ones & b_zeros | a_zeros & b_ones
            in_range = (
                np.maximum(
                    np.bitwise_count(conflicts),
                    2 * np.bitwise_count(conflicts & half_mask),
                )
                <= max_distance
            )
            a_child, b_child, pair = np.unravel_index(
                np.flatnonzero(in_range), in_range.shape
            )
            a, b = a[pair] * _PAGE_FAN_OUT + a_child, b[pair] * _PAGE_FAN_OUT + b_child
            in_bounds = (a < ceil(len(left) / _PAGE_FAN_OUT**level)) & (
                b < ceil(len(right) / _PAGE_FAN_OUT**level)
            )
            if level:
                yield from descend(level - 1, a[in_bounds], b[in_bounds])
            else:
                yield a[in_bounds], b[in_bounds]

    return descend(height - 1, np.zeros(1, int), np.zeros(1, int))


def _levels(fingerprints: np.ndarray, height: int) -> Iterator[list[np.ndarray]]:
    """Yield the ones and zeros masks of each level from the leaves up, indexed by child and parent.

    The last parent is padded with children that have every bit set, which leaves its masks unchanged.
    """
    masks = [fingerprints.view(np.uint64), ~fingerprints.view(np.uint64)]
    for _ in range(height):
        padding = np.full(-len(masks[0]) % _PAGE_FAN_OUT, ~np.uint64(0))
        level = [
            np.concatenate([bits, padding]).reshape(-1, _PAGE_FAN_OUT).T.copy()
            for bits in masks
        ]
        yield level
        masks = [np.bitwise_and.reduce(bits, axis=0) for bits in level]

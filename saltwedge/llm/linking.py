"""Group near duplicates into connected components. Tasks emit a spanning forest instead of every matching pair."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.skew.components import connected_components
from saltwedge.skew.joins import null_safe_join, prepare_lookup_table
from saltwedge.storage.scratch import materialise


class UnionFind:
    """Vectorised union-find over the indices 0 to ``size - 1``. ``roots`` is always up to date."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of ``left`` and ``right`` indices."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each ``node``.

    ``edges`` has ``node`` and ``other`` columns. Isolated nodes form their own component.
    """
    labelled = nodes.join(
        prepare_lookup_table(connected_components(edges)), "node", "left"
    )
    labelled = materialise(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return null_safe_join(labelled, component_ids, ["component"]).drop("component")

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwedge.skew.groups import max_group_rows
from saltwedge.skew.joins import null_safe_join
from saltwedge.storage.scratch import materialise, materialise_with_counts


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in an edge list with ``node`` and ``other`` columns.

    Each iteration merges every node into its lowest-hash neighbour. This shrinks the graph by a constant
    factor even for a path graph, so the number of iterations is logarithmic in the graph size. Once the
    remaining edges fit in one task, they are resolved with union-find.
    """
    node_type = dict(edges.dtypes)["node"]
    edges, counts = materialise_with_counts(edges.select("node", "other"))
    node_mappings = []
    while counts["rows"] > max_group_rows(edges.sparkSession):
        node_mappings.append(
            materialise(_min_hash_neighbours(edges, seed=len(node_mappings)))
        )
        edges, counts = materialise_with_counts(
            _contract_edges(edges, node_mappings[-1])
        )

    components = edges.coalesce(1).mapInPandas(
        _union_find, f"node {node_type}, component {node_type}"
    )
    for node_mapping in reversed(node_mappings):
        joined = null_safe_join(
            node_mapping,
            components.withColumnRenamed("node", "merged"),
            ["merged"],
            "left",
        )
        components = materialise(
            joined.selectExpr("node", "coalesce(component, merged) AS component")
        )
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
    )
    return neighbours.groupBy("node").agg(
        F.expr(f"min_by(other, xxhash64({seed}, other)) AS merged")
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    source_mapped = null_safe_join(edges, node_mapping, ["node"]).selectExpr(
        "other AS node", "merged AS other"
    )
    contracted = null_safe_join(source_mapped, node_mapping, ["node"]).where(
        "merged != other"
    )
    return contracted.selectExpr(
        "least(merged, other) AS node", "greatest(merged, other) AS other"
    ).distinct()


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for node, neighbour in zip(batch["node"], batch["other"]):
            parents[find_root(node)] = find_root(neighbour)
    if parents:
        yield pd.DataFrame(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )

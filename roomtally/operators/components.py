"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each
iteration merges every node into its leader: the node with the smallest hash among itself and its
neighbours. This shrinks every component by a constant factor, including long chains, and fully
contracted components drop out of the graph. The data never grows, and a node's neighbours are never
collected in one task because the joins salt high-degree nodes and giant components.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.operators.skew import HotKeys, salted_join
from roomtally.session import PlanThreshold, checkpoint

# At or below this edge count, single-task union-find is faster than further shuffles.
MAX_UNION_FIND_EDGES = PlanThreshold("spark.roomtally.finishingEdges", 200_000)


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each linked ``node``, its ``component`` (smallest node ID) and the component ``size``.

    ``raw_edges`` has two columns. Edge direction, duplicates, nulls and self-loops are ignored.
    """
    edges = _normalize_edges(raw_edges)
    edge_count = edges.count()
    leader_history: list[DataFrame] = []
    while not leader_history or edge_count > MAX_UNION_FIND_EDGES.of(
        raw_edges.sparkSession
    ):
        leaders = checkpoint(_choose_leaders(edges, seed=len(leader_history)))
        leader_history.append(leaders)
        edges = _contract_edges(edges, edge_count, leaders)
        edge_count = edges.count()

    members = _run_union_find(edges)
    for leaders in reversed(leader_history):
        joined_df = salted_join(
            leaders, members.toDF("leader", "last_leader"), "leader", "left"
        )
        members = checkpoint(
            joined_df.select(
                "node", F.coalesce("last_leader", "leader").alias("leader")
            )
        )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(members, components, "leader").drop("leader")


def _contract_edges(edges: DataFrame, edge_count: int, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders and normalise the result."""
    mapped = edges
    for end in ("low", "high"):
        mapped = HotKeys.of(edges, [end], edge_count).join(
            mapped, leaders.toDF(end, f"{end}_leader")
        )
    return _normalize_edges(mapped.select("low_leader", "high_leader"))


def _normalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.toDF("a", "b").filter("a <> b")
    return checkpoint(
        edges.selectExpr("least(a, b) AS low", "greatest(a, b) AS high").distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    low, high = (
        F.struct(F.xxhash64(F.lit(seed), end).alias("hash"), F.col(end).alias("node"))
        for end in ("low", "high")
    )
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"),
        F.least(low, high).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Find each ``node``'s ``leader`` by union-find. The graph must fit in a single task."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
                parents[find_root(high)] = find_root(low)
        if parents:
            columns = {
                "node": list(parents),
                "leader": [find_root(node) for node in parents],
            }
            node_type = batch.schema.field("low").type
            yield pa.record_batch(columns, pa.schema(dict.fromkeys(columns, node_type)))

    return edges.coalesce(1).mapInArrow(union_find, edges.toDF("node", "leader").schema)

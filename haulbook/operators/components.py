"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours.
On average this removes a constant fraction of the nodes regardless of graph diameter, using only
aggregations and lookup joins.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from haulbook.functions.kernels import label_components
from haulbook.limits import MAX_GROUP_ROWS
from haulbook.operators.joins import Lookup, join_lookup
from haulbook.sources.workspace import MeasuredTable, measure


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label the connected components of a graph given as an edge list of two integer columns.

    Returns `node` and `component`, where `component` is the ID of one of its nodes. Nodes with only
    self-loops are excluded. Contraction stops once the remaining edge count fits in a single task,
    which avoids many iterations over a nearly empty graph.
    """
    edges, edge_count, _ = _distinct_edges(input_edges.toDF("node", "other"))
    leader_mappings = []
    while edge_count > MAX_GROUP_ROWS.of(input_edges):
        leaders = Lookup(_choose_leaders(edges, seed=len(leader_mappings)), ["node"])
        partially_contracted = (
            leaders.join(edges).select("other", "leader").toDF("node", "other")
        )
        contracted = (
            leaders.join(partially_contracted)
            .select("other", "leader")
            .toDF("node", "other")
        )
        edges, edge_count, _ = _distinct_edges(contracted)
        leader_mappings.append(leaders.rows)

    labels = _label_in_single_partition(edges)
    for leaders in reversed(leader_mappings):
        labelled = join_lookup(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> MeasuredTable:
    canonical_edges = edges.where(col("node") != col("other")).select(
        least("node", "other").cast("bigint").alias("node"),
        greatest("node", "other").cast("bigint").alias("other"),
    )
    return measure(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"),
            col(endpoint).alias("leader"),
        )
        for endpoint in ("node", "other")
    ]
    candidates = edges.select(explode(array("node", "other")), least(*endpoints)).toDF(
        "node", "offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            graph = pd.concat(frames)
            nodes, roots = label_components(
                graph["node"].to_numpy(), graph["other"].to_numpy()
            )
            yield pd.DataFrame({"node": nodes, "component": roots})

    return edges.coalesce(1).mapInPandas(
        label_partition, "node bigint, component bigint"
    )

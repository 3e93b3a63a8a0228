"""Traverse graphs to any depth using iterative joins, materializing each iteration in the shared directory."""

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import materialize, scratch_workspace


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` of a two-column edge list and its ``component``, identified by its smallest node.

    Edges are directed from the larger node to the smaller and repeatedly relinked to smaller nodes until every
    component is a star. The iteration count grows with the logarithm of a component's size, not with its diameter
    (Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014). A node's neighbours are only ever
    aggregated with min, so the edges of a high-degree node are never collected in a single task.
    """
    with scratch_workspace(undirected_edges.sparkSession, "components") as checkpoint:
        edges = (
            undirected_edges.toDF("a", "b")
            .filter("a <> b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        )
        edges = checkpoint(edges.distinct(), "edges")
        while not _is_star_forest(edges):
            edges = checkpoint(_merge_parents(_link_to_grandparents(edges)), "edges")
        roots = edges.select("parent").distinct().select("parent", "parent")
        return materialize(edges.union(roots).toDF("node", "component"), "components")


def find_reachable_nodes(seeds: DataFrame, flows: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``seeds``, with its minimum ``hops`` and its nearest seed as ``origin``.

    ``seeds`` has a single string column. Each row of ``flows`` is a hyperedge from all its ``sources`` to all its
    ``targets``. The breadth-first search traverses it as one hop, avoiding a cross product of the two arrays. Ties
    between equally near seeds go to the smallest.

    The frontier and its outgoing flows are materialized before they are joined. Spark then knows their size and, while
    they are small, broadcasts them instead of shuffling ``flows`` at every hop.
    """
    flows = flows.filter("size(sources) > 0 AND size(targets) > 0").selectExpr(
        "sort_array(sources) AS sources", "sort_array(targets) AS targets"
    )
    min_origin = F.min("origin").alias("origin")
    with scratch_workspace(flows.sparkSession, "reach") as checkpoint:
        flows = checkpoint(
            flows.distinct().withColumn("flow", F.monotonically_increasing_id()),
            "flows",
        )
        flow_sources = flows.selectExpr("flow", "explode(sources) AS node")
        frontiers = [
            checkpoint(
                seeds.toDF("node")
                .distinct()
                .selectExpr("node", "0L AS hops", "node AS origin"),
                "seeds",
            )
        ]
        for hops in itertools.count(1):
            visited = functools.reduce(DataFrame.union, frontiers)
            if frontiers[-1].isEmpty():
                return materialize(visited, "reached")
            outgoing_flows = checkpoint(
                lookup_join(flow_sources, frontiers[-1], ["node"])
                .groupBy("flow")
                .agg(min_origin),
                "entered",
            )
            neighbours = flows.join(outgoing_flows, "flow").selectExpr(
                "explode(targets) AS node", "origin"
            )
            unvisited = (
                neighbours.groupBy("node")
                .agg(min_origin)
                .join(visited, "node", "left_anti")
            )
            frontiers.append(
                checkpoint(
                    unvisited.selectExpr("node", f"{hops}L AS hops", "origin"),
                    "frontier",
                )
            )


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Relink each edge to the smallest parent of its parent, if there is one."""
    joined_df = lookup_join(
        edges, _smallest_parents(edges).toDF("parent", "smallest"), ["parent"], "left"
    )
    return joined_df.selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    ).distinct()


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its smallest parent."""
    joined_df = lookup_join(edges, _smallest_parents(edges), ["node"])
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_parent) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )

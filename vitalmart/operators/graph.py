"""Iterative graph algorithms: connected components and terminal nodes of chains.

Each iteration is materialized in the shared scratch directory. This truncates the query plan and
limits recomputation after an executor failure to part of one iteration.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, struct

from vitalmart.functions import kernels
from vitalmart.limits import EDGES_PER_TASK
from vitalmart.skew import SizedTable, lookup, materialize_sized
from vitalmart.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_NODE_KEY = ["Layer", "Node"]
_ROOTS_SCHEMA = "Layer string, Node bigint, Root bigint"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` (``Layer``, ``Source``, ``Target``) with a component ``Root``.

    Nodes in a layer share a root if and only if a path connects them. In each iteration, every task
    finds the components within its own bounded partition of edges. Only nodes that span partitions
    produce edges for the next iteration, linking their local roots, so the graph shrinks
    geometrically regardless of path length. Labels are then propagated from the last iteration back
    to the first.
    """
    root_mappings: list[DataFrame] = []
    while True:
        edges, edge_count = materialize_with_count(edges)
        num_partitions = max(1, math.ceil(edge_count / EDGES_PER_TASK.value_for(edges)))
        range_key = "Layer", "Source", "Target"
        partitioned = (
            edges.repartitionByRange(num_partitions, *range_key)
            if num_partitions > 1
            else edges.coalesce(1)
        )
        find_local_roots = partial(kernels.local_roots, salt=len(root_mappings))
        roots = materialize(partitioned.mapInPandas(find_local_roots, _ROOTS_SCHEMA))
        if num_partitions == 1:
            break
        min_roots = roots.groupBy(_NODE_KEY).agg(F.min("Root").alias("Source"))
        root_mappings.append(min_roots)
        edges = (
            roots.join(min_roots, _NODE_KEY)
            .selectExpr("Layer", "Source", "Root AS Target")
            .where("Source != Target")
            .distinct()
        )
    for min_roots in reversed(root_mappings):
        roots = materialize(
            min_roots.join(
                roots.withColumnRenamed("Node", "Source"), ["Layer", "Source"], "left"
            )
            .withColumn("Root", coalesce("Root", "Source"))
            .drop("Source")
        )
    return roots


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow edges (``Node``, ``Next``; one per node) to the first node with no outgoing edge.

    Returns ``Node``, ``End`` and ``Hops``; the last two are null for chains that enter a cycle.
    Pointer jumping doubles the distance covered in each iteration. If any unresolved chain has a
    terminal node, at least one resolves in the next iteration, so an iteration with no progress
    means that all remaining chains lead to cycles.
    """
    paths, size = materialize_sized(
        edges.selectExpr("Node", "Next", "1L AS Hops", "false AS Done")
    )
    prev_resolved_count = 0
    while True:
        successors = paths.select(
            col("Node").alias("Next"), struct("*").alias("Onward")
        )
        unresolved = paths.where("NOT Done")
        extended = lookup(
            unresolved, SizedTable(successors, size), ["Next"], "left"
        ).selectExpr(
            "Node",
            "coalesce(Onward.Next, Next) AS Next",
            "Hops + coalesce(Onward.Hops, 0) AS Hops",
            "coalesce(Onward.Done, true) AS Done",
        )
        paths, (resolved_count, total_count) = materialize_with_metric(
            extended.unionByName(paths.where("Done")),
            array(count_if("Done"), count("*")),
        )
        if resolved_count in (prev_resolved_count, total_count):
            return paths.selectExpr(
                "Node", "if(Done, Next, NULL) AS End", "if(Done, Hops, NULL) AS Hops"
            )
        prev_resolved_count = resolved_count

"""Connected components of a graph whose nodes are fingerprints or addresses."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size, sort_array

from vitalmart.functions.kernels import label_components
from vitalmart.limits import EDGES_PER_TASK
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``root`` to each ``node`` in the edges (non-null ``source`` and ``target``).

    Two nodes share a root if and only if they are connected, and the root belongs to their
    component. Tasks contract bounded chunks of edges, starting on the input partitions without a
    shuffle. A node that appears in several chunks links its local roots, and these edges form the
    next, smaller graph. A high-degree node is spread across many chunks and collects one root per
    chunk rather than all its neighbors. Each iteration is materialized, so losing an executor only
    requires recomputing part of one iteration.
    """
    edges_per_task = EDGES_PER_TASK.value_for(edges)
    node_type = edges.schema["source"].dataType.simpleString()
    root_mappings: list[DataFrame] = []
    while True:
        contract = partial(
            _contract_partitions, share=edges_per_task, salt=len(root_mappings)
        )
        local_roots = edges.mapInPandas(contract, f"node {node_type}, root {node_type}")
        roots_by_node, num_edges = materialize_with_metric(
            local_roots.groupBy("node").agg(
                sort_array(collect_set("root")).alias("roots")
            ),
            F.sum(size("roots") - 1),
        )
        root_mappings.append(roots_by_node.selectExpr("node", "roots[0] AS root"))
        if not num_edges:
            break
        edges = roots_by_node.selectExpr(
            "roots[0] AS source", "explode(slice(roots, 2, size(roots))) AS target"
        ).distinct()
        if num_edges > edges_per_task:
            edges = edges.repartitionByRange(
                math.ceil(num_edges / edges_per_task), "source", "target"
            )
        else:
            edges = edges.repartition(1)

    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = labels.selectExpr("node AS root", "root AS final")
        labels = lookup(mapping, final_roots, ["root"], "left").selectExpr(
            "node", "coalesce(final, root) AS root"
        )
    return labels


def _contract_partitions(
    batches: Iterator[pd.DataFrame], share: int, salt: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= share:
            yield _contract_edges(pd.concat(buffer), salt)
            buffer = []
    if buffer:
        yield _contract_edges(pd.concat(buffer), salt)


def _contract_edges(edges: pd.DataFrame, salt: int) -> pd.DataFrame:
    """Map each node to a component root chosen by salted hash.

    Choosing the smallest node would shorten an ascending path by only one node per iteration.
    """
    endpoints, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
    order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes.to_numpy()) ^ np.uint64(salt))
    )
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints]
    roots = label_components(len(nodes), *np.split(endpoints, 2))
    return pd.DataFrame({"node": nodes, "root": nodes[roots]})

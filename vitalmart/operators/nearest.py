"""Exact k-nearest-neighbor search in low dimensions, without an all-pairs comparison.

The space is partitioned at quantiles, one axis at a time, into cells with similar point counts.
The neighbors in a point's own cell give an upper bound on the distance to its true neighbors.
Each point is then joined only to the cells that intersect a ball of that radius.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import sum_columns
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize, materialize_with_count

# Pads each search radius by far more than the floating-point error from rotating the axes.
_MARGIN = 1e-9


class _TreeLevel(NamedTuple):
    """The split points (``Cuts``) that divide each ``Cell`` into ``slabs`` parts along an axis."""

    axis: str
    slabs: int
    cuts: DataFrame
    is_first: bool

    def attach(self, df: DataFrame) -> DataFrame:
        if self.is_first:
            return df.withColumn("Cuts", self.cuts.select("Cuts").scalar())
        return df.join(self.cuts, "Cell")


def find_nearest_areas(
    profiles: DataFrame, features: Sequence[str], k: int = 5, cell_size: int = 32
) -> DataFrame:
    """Find the ``k`` nearest other areas for each ``LocationID``, breaking ties by lowest ID.

    Areas with identical features are deduplicated into one site and searched once. Only a site's
    lowest IDs can be returned as neighbors, so a heavily duplicated profile adds no search cost.
    """
    k_with_self = k + 1
    duplicate_window = Window.partitionBy(*features).orderBy("LocationID")
    axes = _rotate_axes(features)
    sites, num_sites = materialize_with_count(
        profiles.withColumn("Twin", row_number().over(duplicate_window))
        .filter(col("Twin") <= k_with_self)
        .groupBy(*features)
        .agg(collect_list("LocationID").alias("Members"))
        .select(array(*features).alias("Point"), "Members", *axes.values())
        .withColumn("Cell", lit(0).cast("long"))
    )
    partitioned, levels = _partition_sites(
        sites, list(axes), num_sites // max(cell_size, k_with_self)
    )

    def euclidean_distance(other: Column) -> Column:
        deltas = [col("Point")[index] - other[index] for index in range(len(features))]
        return sqrt(sum_columns([delta * delta for delta in deltas]))

    cell_points = collect_list("Point").over(Window.partitionBy("Cell"))
    radius = get(sort_array(transform("Mates", euclidean_distance)), k)
    queries = partitioned.withColumn("Mates", cell_points).select(
        "Cell", "Point", *axes, coalesce(radius, lit(float("inf"))).alias("Radius")
    )
    rank_window = Window.partitionBy("Point").orderBy("Distance", "PeerID")
    neighbors = (
        _find_intersecting_cells(queries, levels)
        .join(partitioned.selectExpr("Cell", "Point AS Other", "Members"), "Cell")
        .withColumn("Distance", euclidean_distance(col("Other")))
        .filter("Distance <= Radius")
        .select("Point", "Distance", explode("Members").alias("PeerID"))
        .withColumn("Place", row_number().over(rank_window))
        .filter(col("Place") <= k_with_self)
        .groupBy("Point")
        .agg(sort_array(collect_list(struct("Distance", "PeerID"))).alias("Closest"))
    )
    without_self = F.filter("Closest", lambda peer: peer["PeerID"] != col("LocationID"))
    return (
        lookup(
            profiles.select("LocationID", array(*features).alias("Point")),
            neighbors,
            ["Point"],
        )
        .select(
            "LocationID", posexplode(F.slice(without_self, 1, k)).alias("Place", "Peer")
        )
        .selectExpr(
            "LocationID", "Place + 1 AS PeerRank", "Peer.PeerID", "Peer.Distance"
        )
    )


def _rotate_axes(features: Sequence[str]) -> dict[str, Column]:
    """Project features onto rotated axes, so sites that share a feature value can be split."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(features), len(features)))
    )
    axes = {}
    for index, weights in enumerate(rotation.tolist()):
        terms = [
            col(name) * weight for name, weight in zip(features, weights, strict=True)
        ]
        axes[f"Axis{index}"] = sum_columns(terms).alias(f"Axis{index}")
    return axes


def _partition_sites(
    sites: DataFrame, axes: list[str], max_cells: int
) -> tuple[DataFrame, list[_TreeLevel]]:
    """Split the root cell into at most ``max_cells`` cells; return the sites and tree levels."""
    partitioned, levels = sites, []
    for index, axis in enumerate(axes):
        num_slabs = round(max_cells ** (1 / (len(axes) - index)))
        if num_slabs < 2:
            continue
        max_cells //= num_slabs
        quantiles = percentile_approx(
            axis, [slab / num_slabs for slab in range(1, num_slabs)]
        )
        split_points = materialize(
            partitioned.groupBy("Cell").agg(quantiles.alias("Cuts"))
        )
        levels.append(_TreeLevel(axis, num_slabs, split_points, is_first=not levels))
        cell_id = col("Cell") * num_slabs + _slab_index(col(axis))
        partitioned = (
            levels[-1].attach(partitioned).withColumn("Cell", cell_id).drop("Cuts")
        )
    return partitioned, levels


def _find_intersecting_cells(queries: DataFrame, levels: list[_TreeLevel]) -> DataFrame:
    """Return one row per query point and ``Cell`` within its search radius.

    At each level, the distance to a slab reduces the radius left for the remaining axes.
    """
    radius, slab = col("Reach"), col("Slab")
    probes = queries.withColumn("Reach", col("Radius") + _MARGIN)
    for level in levels:
        coord = col(level.axis)
        distance = greatest(
            get("Cuts", slab - 1) - coord, coord - get("Cuts", slab), lit(0.0)
        )
        slab_range = sequence(_slab_index(coord - radius), _slab_index(coord + radius))
        remaining_radius = sqrt(
            greatest(radius * radius - distance * distance, lit(0.0))
        )
        cell_id = (
            slab.cast("long") if level.is_first else col("Cell") * level.slabs + slab
        )
        probes = (
            level.attach(probes)
            .withColumn("Slab", explode(slab_range))
            .withColumns({"Cell": cell_id, "Reach": remaining_radius})
            .drop("Cuts")
        )
    return probes


def _slab_index(coord: Column) -> Column:
    return size(F.filter("Cuts", lambda split_point: split_point < coord))

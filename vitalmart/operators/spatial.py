"""Spatial operators: autocorrelation, hotspot clustering, imputation and area merger resolution."""

import itertools
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, covar_pop, isnull

from vitalmart.concurrency import run_concurrently
from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import (
    exact_sum,
    to_hundredths,
    pooled_mean,
    rounded_mean,
)
from vitalmart.operators import graph
from vitalmart.operators.borders import Borders
from vitalmart.operators.comparisons import compute_yearly_stats
from vitalmart.operators.series import (
    AREA_YEAR_KEY,
    QUESTION_YEAR_KEY,
    filter_overall_percentages,
    filter_overall_rows,
)
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.skew import with_size_hint, lookup, materialize_sized
from vitalmart.sources.scratch import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
)


def compute_morans_i(area_values: DataFrame, borders: DataFrame) -> DataFrame:
    """Compute Moran's I, the spatial autocorrelation of adjacent areas, per question and year.

    The mean product of deviations over adjacent pairs equals their covariance plus the product of
    their mean deviations, so the values do not need to be centered before the join.
    """
    jobs = [partial(materialize, area_values), partial(Borders.of, borders)]
    area_values, adjacency = run_concurrently(area_values.sparkSession, jobs)
    neighbor_stats = (
        adjacency.join(
            area_values.withColumnRenamed("AreaValue", "SourceValue"), "Source"
        )
        .join(
            area_values.withColumnRenamed("AreaValue", "TargetValue"),
            "Target",
            QUESTION_YEAR_KEY,
        )
        .pairs.groupBy(QUESTION_YEAR_KEY)
        .agg(
            count("*").alias("Borders"),
            covar_pop("SourceValue", "TargetValue").alias("Covariance"),
            avg("SourceValue").alias("SourceMean"),
            avg("TargetValue").alias("TargetMean"),
        )
    )
    return (
        compute_yearly_stats(area_values)
        .join(neighbor_stats, QUESTION_YEAR_KEY, "left")
        .selectExpr(
            *QUESTION_YEAR_KEY,
            "AreaCount",
            "coalesce(Borders, 0) AS BorderCount",
            "(Covariance + (SourceMean - Mean) * (TargetMean - Mean)) / Variance AS MoransI",
        )
    )


def hotspot_clusters(
    observations: DataFrame, borders: DataFrame, factor: Fraction = Fraction("1.1")
) -> DataFrame:
    """Group areas above ``factor`` times a question's national mean into contiguous clusters."""
    series_key = ["Question", "LocationID"]
    area_means = (
        filter_overall_rows(observations, *series_key)
        .groupBy(series_key)
        .agg(
            rounded_mean("DataValue").alias("AreaAvg"),
            exact_sum("DataValue").alias("Total"),
            count("DataValue").alias("Records"),
        )
    )
    jobs = [partial(materialize_sized, area_means), partial(Borders.of, borders)]
    (areas, size), adjacency = run_concurrently(area_means.sparkSession, jobs)
    national_means = areas.groupBy("Question").agg(
        pooled_mean("Total", "Records").alias("National")
    )
    is_hotspot = (
        to_hundredths("AreaAvg") * factor.denominator
        > to_hundredths("National") * factor.numerator
    )
    hotspots = lookup(areas, with_size_hint(national_means, size), ["Question"]).filter(
        is_hotspot
    )
    hotspots = materialize(hotspots.select(*series_key, "AreaAvg"))

    nodes = hotspots.selectExpr("Question AS Layer", "LocationID")
    edges = adjacency.join(nodes, "Source").join(nodes, "Target", ["Layer"]).pairs
    components = graph.find_connected_components(edges).withColumnsRenamed(
        {"Layer": "Question", "Node": "LocationID"}
    )
    clusters = components.groupBy("Question", "Root").agg(
        F.min("LocationID").alias("ClusterID"), count("*").alias("ClusterSize")
    )
    labeled = hotspots.join(components, series_key, "left")
    return lookup(
        labeled, with_size_hint(clusters, size), ["Question", "Root"], "left"
    ).selectExpr(
        *hotspots.columns,
        "coalesce(ClusterID, LocationID) AS ClusterID",
        "coalesce(ClusterSize, 1) AS ClusterSize",
    )


def impute_from_neighbors(
    observations: DataFrame, borders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing values per condition and year by breadth-first search from reporting areas.

    A missing area gets the mean of its neighbors in the previous BFS level (``Ring``). All topics
    and years are processed together. Neighbors are at most one level apart, so each iteration
    reads only the last two frontiers instead of the full visited set.
    """
    spark = observations.sparkSession
    key_cols = ["Topic", "YearStart", "LocationID"]
    adjacency = Borders.of(borders).both_ways()
    scratch_dir = create_scratch_folder(spark, "rings")
    reported = filter_overall_percentages(observations, *AREA_YEAR_KEY).filter(
        col("Topic").isin(*settings.condition_topics)
    )
    frontier = reported.groupBy(key_cols).agg(avg("DataValue").alias("AreaValue"))
    prev_frontier = None
    for depth in itertools.count():
        frontier, row_count = materialize_with_count(
            frontier, f"{scratch_dir}/Ring={depth}"
        )
        if row_count == 0:
            break
        if prev_frontier is None:
            recently_visited = frontier
            adjacency = _filter_borders_to_missing_areas(adjacency, frontier)
        else:
            recently_visited = frontier.unionByName(prev_frontier)
        prev_frontier = frontier
        frontier = (
            adjacency.join(frontier, "Source")
            .pairs.withColumnRenamed("Target", "LocationID")
            .groupBy(key_cols)
            .agg(avg("AreaValue").alias("AreaValue"))
            .join(recently_visited, key_cols, "left_anti")
        )
    schema = (
        "Topic string, YearStart int, LocationID bigint, Ring int, AreaValue double"
    )
    return (
        spark.read.schema(schema)
        .parquet(scratch_dir)
        .select(*key_cols, "Ring", "AreaValue")
    )


def resolve_successors(locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Resolve each registered area to its current successor, with own and pooled record counts."""
    merged = locations.filter(all_not_null("SuccessorID"))
    terminal_nodes = graph.find_terminal_nodes(
        merged.selectExpr("LocationID AS Node", "SuccessorID AS Next")
    )
    unmerged = locations.filter(isnull("SuccessorID"))
    resolved = terminal_nodes.selectExpr(
        "Node AS LocationID", "End AS CurrentID", "int(Hops) AS Hops"
    )
    resolved = resolved.unionByName(
        unmerged.selectExpr("LocationID", "LocationID AS CurrentID", "0 AS Hops")
    )
    record_counts = observations.groupBy("LocationID").agg(
        count("DataValue").alias("OwnRecords")
    )
    areas = materialize(
        resolved.join(record_counts, "LocationID", "left").fillna({"OwnRecords": 0})
    )
    pooled_counts = areas.groupBy("CurrentID").agg(
        F.sum("OwnRecords").alias("PooledRecords")
    )
    return lookup(areas, pooled_counts, ["CurrentID"], "left").select(
        *areas.columns, "PooledRecords"
    )


def _filter_borders_to_missing_areas(
    adjacency: Borders, reported: DataFrame
) -> Borders:
    """Keep only the edges whose target area is missing a value for some topic and year."""
    topic_year_count = reported.select(count_distinct("Topic", "YearStart")).scalar()
    counts = reported.groupBy(col("LocationID").alias("Target")).count()
    complete_areas = counts.filter(col("count") == topic_year_count).drop("count")
    edges_to_missing = lookup(adjacency.pairs, complete_areas, ["Target"], "anti")
    return adjacency._replace(pairs=materialize(edges_to_missing))

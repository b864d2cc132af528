"""Fuzzy matching of abbreviated or differently spelled names to registered areas."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from vitalmart.functions.columns import hash_bucket
from vitalmart.functions.text import folded
from vitalmart.limits import NAMES_PER_TASK
from vitalmart.skew import lookup, materialize_sized
from vitalmart.sources.scratch import materialize

# Names with the same trigram set are indistinguishable, so they are compared only once.
_NAME_KEY = ["Scope", "Pieces"]

# Search scope of a name: a single state or all states.
_ONE_STATE, _ALL_STATES = "state ", "all"


def recover_area_ids(
    observations: DataFrame,
    places: DataFrame,
    min_similarity: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Find the most similar registered area for each state and name among rows with no area ID.

    Similarity is the Jaccard index of the names' trigram sets. Rows with a null state are matched
    against all states. ``MatchedID`` is null if no area reaches ``min_similarity`` or several tie.
    An identical trigram set is the best possible match, so an equi-join resolves those names. Only
    the rest are fuzzy matched, and candidate pairs are never shuffled or materialized.
    """
    scope = coalesce(concat(lit(_ONE_STATE), "LocationAbbr"), lit(_ALL_STATES))
    unresolved = materialize(
        observations.filter("LocationID IS NULL AND LocationDesc IS NOT NULL")
        .groupBy("LocationAbbr", "LocationDesc")
        .agg(count("*").alias("RowCount"))
        .withColumn("Name", folded("LocationDesc"))
        .withColumns({"Scope": scope, "Pieces": _extract_trigrams("Name")})
        .drop("Name")
    )
    scopes = array(concat(lit(_ONE_STATE), "StateAbbr"), lit(_ALL_STATES))
    candidates = materialize(
        places.withColumn("Name", folded("LocationName"))
        .withColumn("Pieces", _extract_trigrams("Name"))
        .withColumn("Scope", explode(scopes))
        .groupBy(_NAME_KEY)
        .agg(count("*").alias("Areas"), F.min("LocationID").alias("AreaID"))
    )
    queries = unresolved.select(_NAME_KEY).filter("Pieces IS NOT NULL").distinct()
    joined = materialize(queries.join(candidates.hint("merge"), _NAME_KEY, "left"))
    exact_matches = joined.filter(isnotnull("Areas") & lit(min_similarity <= 1))
    unmatched = joined.filter("Areas IS NULL").select(_NAME_KEY)
    best_matches = (
        _find_best_matches_per_tile(unmatched, candidates, min_similarity)
        .unionByName(exact_matches.withColumn("Similarity", lit(1.0)))
        .groupBy(*_NAME_KEY, "Similarity")
        .agg(F.sum("Areas").alias("Areas"), F.min("AreaID").alias("AreaID"))
        .groupBy(_NAME_KEY)
        .agg(F.max(struct("Similarity", "Areas", "AreaID")).alias("Best"))
    )
    return unresolved.join(best_matches, _NAME_KEY, "left").selectExpr(
        "LocationAbbr",
        "LocationDesc",
        "RowCount",
        "if(Best.Areas = 1, Best.AreaID, NULL) AS MatchedID",
        "Best.Similarity AS Similarity",
        "coalesce(Best.Areas, 0) AS BestCount",
    )


def _extract_trigrams(column: str) -> Column:
    """Return the sorted distinct trigrams of a string, or null if it has under three characters."""
    trigrams = f"transform(sequence(1, length({column}) - 2), start -> substr({column}, start, 3))"
    return when(length(column) >= 3, sort_array(array_distinct(expr(trigrams))))


def _find_best_matches_per_tile(
    queries: DataFrame, candidates: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the top ``Similarity``, tied ``Areas`` count and one ``AreaID`` per name and tile."""

    def match_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        postings = defaultdict(list)
        trigram_counts = np.zeros(candidate_table.num_rows, np.int64)
        for candidate_idx, trigrams in enumerate(candidate_table["Pieces"].to_pylist()):
            trigram_counts[candidate_idx] = len(trigrams)
            for trigram in trigrams:
                postings[trigram].append(candidate_idx)
        inverted_index = {
            trigram: np.array(indices) for trigram, indices in postings.items()
        }
        area_counts = candidate_table["Areas"].to_numpy()
        best_scores = np.zeros(query_table.num_rows)
        best_indices, tie_counts = np.zeros((2, query_table.num_rows), np.int64)
        for query_idx, trigrams in enumerate(query_table["Pieces"].to_pylist()):
            if not (
                hits := [
                    inverted_index[trigram]
                    for trigram in trigrams
                    if trigram in inverted_index
                ]
            ):
                continue
            intersection_sizes = np.bincount(
                np.concatenate(hits), minlength=candidate_table.num_rows
            )
            union_sizes = trigram_counts + len(trigrams) - intersection_sizes
            similarity = intersection_sizes / union_sizes
            best_idx = similarity.argmax()
            if (
                Fraction(int(intersection_sizes[best_idx]), int(union_sizes[best_idx]))
                >= min_similarity
            ):
                best_indices[query_idx], best_scores[query_idx] = (
                    best_idx,
                    similarity[best_idx],
                )
                tie_counts[query_idx] = area_counts[
                    similarity == similarity[best_idx]
                ].sum()
        matched_rows = np.flatnonzero(tie_counts)
        return (
            query_table.select(_NAME_KEY)
            .take(matched_rows)
            .append_column("Similarity", pa.array(best_scores[matched_rows]))
            .append_column("Areas", pa.array(tie_counts[matched_rows]))
            .append_column(
                "AreaID",
                candidate_table["AreaID"]
                .take(best_indices[matched_rows])
                .cast("int64"),
            )
        )

    left, right = _partition_into_tiles(queries, candidates)
    schema = "Scope string, Pieces array<string>, Similarity double, Areas bigint, AreaID bigint"
    return left.cogroup(right).applyInArrow(match_tile, schema)


def _partition_into_tiles(
    left: DataFrame, right: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Group both sides by scope and tile: a pair of buckets of about ``NAMES_PER_TASK`` names."""
    num_buckets = ceil(count("*") / NAMES_PER_TASK.value_for(left)).cast("int")
    grid = materialize_sized(
        left.groupBy("Scope")
        .agg(num_buckets.alias("LeftStrips"))
        .join(right.groupBy("Scope").agg(num_buckets.alias("RightStrips")), "Scope")
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            lookup(df, grid, ["Scope"])
            .withColumn(f"{side}Strip", hash_bucket(["Pieces"], col(f"{side}Strips")))
            .withColumn(
                f"{other_side}Strip",
                expr(f"explode(sequence(0, {other_side}Strips - 1))"),
            )
            .drop("LeftStrips", "RightStrips")
            .groupBy("Scope", "LeftStrip", "RightStrip")
        )

    valid_right = right.filter("Pieces IS NOT NULL")
    return group_by_tile(left, "Left", "Right"), group_by_tile(
        valid_right, "Right", "Left"
    )

"""Tests that quantiles, sketches, samples and bootstrap intervals meet their error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    to_pandas,
    parametrize_query,
    run_sql_to_pandas,
)
from tests.rows import RISK_FIELDS, observations
from vitalmart.operators import associations, summaries
from vitalmart.queries.associations import TOPIC_MEANS_SQL
from vitalmart.sources import tables as input_tables

EXACT_COVERAGE_SQL = """
WITH used AS (FROM observations WHERE LocationID IS NOT NULL AND DataValue IS NOT NULL)
SELECT Topic, now.YearStart, count(*) FILTER (used.YearStart = now.YearStart) AS RecordCount,
    count(DISTINCT LocationID) FILTER (used.YearStart = now.YearStart) AS AreasInYear,
    count(DISTINCT LocationID) AS AreasToDate
FROM (SELECT DISTINCT Topic, YearStart FROM used) now
JOIN used USING (Topic)
WHERE used.YearStart <= now.YearStart
GROUP BY Topic, now.YearStart
"""


@parametrize_query("approx_value_quantiles", "large", "awkward")
def test_approx_quantiles_are_within_rank_error(result, data, tables):
    values_sql = (
        "SELECT Question, YearStart, list(DataValue) AS Figures FROM observations"
    )
    groups = run_sql_to_pandas(
        f"{values_sql} WHERE DataValue IS NOT NULL GROUP BY ALL", data[tables]
    )
    actual = to_pandas(result)
    assert len(actual) == len(groups) == len(actual.merge(groups))
    for row in actual.merge(groups).itertuples():
        values, size = row.Figures, len(row.Figures)
        assert (row.ValueCount, row.LowestValue) == (size, values.min())
        assert row.P05 <= row.P25 <= row.P50 <= row.P75 <= row.P95 <= row.HighestValue
        assert row.HighestValue == values.max()
        for percentile in (5, 25, 50, 75, 95):
            estimate = getattr(row, f"P{percentile:02}")
            assert estimate in values
            assert (values < estimate).sum() <= (percentile + 1) / 100 * size + 1
            assert (values <= estimate).sum() >= (percentile - 1) / 100 * size - 1


@parametrize_query("approx_location_coverage", "medium", "awkward")
def test_coverage_is_exact_within_sketch_capacity(result, data, tables):
    assert_matches_sql(result, EXACT_COVERAGE_SQL, data[tables])


def test_high_cardinality_sketches_stay_small_and_merge_across_years(spark):
    # Each year has 100,000 areas and shares half of them with the next.
    df = spark.range(300_000).selectExpr(
        "'Diabetes' AS Topic",
        "int(2020 + id DIV 100000) AS YearStart",
        "id - 50000 * (id DIV 100000) AS LocationID",
        "1D AS DataValue",
    )
    sketches_df = summaries.coverage_sketches(df.union(df))
    assert to_pandas(sketches_df).Areas.map(len).max() < 140_000
    cumulative = to_pandas(
        summaries.estimate_cumulative_coverage(sketches_df)
    ).sort_values("YearStart")
    assert cumulative.AreasToDate.tolist() == pytest.approx(
        [100_000, 150_000, 200_000], rel=0.03
    )
    range_coverage = summaries.estimate_coverage_between(
        sketches_df, 2021, 2022
    ).first()
    assert range_coverage.Areas == pytest.approx(150_000, rel=0.03)


@parametrize_query("stratified_review_sample", "small", "awkward")
def test_sample_draws_up_to_20_source_rows_per_stratum(spark, result, data, tables):
    source = to_multiset(
        input_tables.observations(spark, data[tables]).select(summaries.SAMPLED_COLUMNS)
    )
    stratum_sizes = Counter(row[:2] for row in source.elements())
    sample = list(to_multiset(result).elements())
    assert Counter(row[:-2] for row in sample) <= source
    assert Counter(row[:2] for row in sample) == {
        key: min(n, 20) for key, n in stratum_sizes.items()
    }
    for row in sample:
        assert row[-2:] == (stratum_sizes[row[:2]], max(stratum_sizes[row[:2]] / 20, 1))


def test_sample_depends_on_seed_not_partitioning(spark, data):
    df = input_tables.observations(spark, data["awkward"])
    sample = to_multiset(summaries.draw_stratified_sample(df))
    assert (
        to_multiset(summaries.draw_stratified_sample(df.repartition(7, "DataValue")))
        == sample
    )
    assert to_multiset(summaries.draw_stratified_sample(df, seed=1)) != sample


def test_sampling_is_uniform_with_duplicate_rows(spark):
    values = [-1.0] * 30 + [-2.0] * 6 + [float(number) for number in range(54)]
    rows = [
        {"Topic": str(topic), "DataValue": value}
        for topic in range(400)
        for value in values
    ]
    sample = to_pandas(summaries.draw_stratified_sample(observations(spark, *rows)))
    duplicate_counts = (sample.DataValue == -1).groupby(sample.Topic).sum()
    # Hypergeometric mean and variance: 20 draws without replacement from 90 rows, 30 matching.
    assert duplicate_counts.mean() == pytest.approx(20 / 3, abs=0.3)
    assert duplicate_counts.var() == pytest.approx(20 * 2 / 9 * 70 / 89, rel=0.25)
    assert (sample.DataValue == -2).mean() == pytest.approx(6 / 90, abs=0.01)


def cluster_bootstrap_interval(points, replicates=3000):
    """Return the correlation's 95% percentile interval, resampling whole areas with replacement."""
    clusters = [
        area[["Risk", "Level"]].to_numpy() for _, area in points.groupby("LocationID")
    ]
    draws = np.random.default_rng(0).integers(
        len(clusters), size=(replicates, len(clusters))
    )
    correlations = [
        np.corrcoef(np.vstack([clusters[index] for index in draw]).T)[0, 1]
        for draw in draws
    ]
    return np.quantile(correlations, [0.025, 0.975])


@parametrize_query("correlation_bootstrap", "medium", "awkward")
def test_intervals_match_reference_cluster_bootstrap(result, data, tables):
    pairs_sql = (
        f"{TOPIC_MEANS_SQL} FROM conditions JOIN risks USING (LocationID, YearStart)"
    )
    topics = run_sql_to_pandas(pairs_sql, data[tables]).groupby("ConditionTopic")
    actual_by_topic = {row[0]: row for row in to_multiset(result)}
    assert actual_by_topic.keys() == topics.groups.keys()
    for topic, points in topics:
        _, area_count, correlation, *bounds = actual_by_topic[topic]
        assert area_count == points.LocationID.nunique()
        assert correlation == pytest.approx(points.Risk.corr(points.Level), abs=1e-9)
        if area_count < 30:
            assert bounds == [None, None]
        else:
            low, high = cluster_bootstrap_interval(points)
            assert bounds == pytest.approx([low, high], abs=(high - low) / 5)


def test_zero_variance_yields_null_correlation_and_interval(spark):
    risks = [
        RISK_FIELDS | {"LocationID": location_id, "DataValue": 0.1}
        for location_id in range(40)
    ]
    conditions = [
        {"LocationID": location_id, "DataValue": float(location_id)}
        for location_id in range(40)
    ]
    means_df = associations.compute_topic_means(
        observations(spark, *risks, *conditions)
    )
    assert_rows_equal(
        associations.bootstrap_correlations(means_df),
        [("Diabetes", 40, None, None, None)],
    )


def test_large_sample_interval_matches_normal_approximation(spark):
    rng, area_count = np.random.default_rng(0), 5000
    risks = rng.normal(20, 3, area_count)
    levels = risks + rng.normal(0, 4, area_count)
    rows = [
        (n, float(x), {"Diabetes": float(y)})
        for n, (x, y) in enumerate(zip(risks, levels))
    ]
    schema = "LocationID long, Risk double, Conditions map<string, double>"
    [actual] = associations.bootstrap_correlations(
        spark.createDataFrame(rows, schema)
    ).collect()
    margin_of_error = 1.96 * (1 - actual.PearsonCorr**2) / area_count**0.5
    expected = [
        actual.PearsonCorr - margin_of_error,
        actual.PearsonCorr + margin_of_error,
    ]
    assert actual.AreaCount == area_count
    assert [actual.LowBound, actual.HighBound] == pytest.approx(
        expected, abs=margin_of_error / 4
    )

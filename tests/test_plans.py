"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from vitalmart.queries.catalog import discover_queries

pytestmark = pytest.mark.parametrize("tables", ["awkward"])


@pytest.mark.parametrize("query", discover_queries())
def test_plans_have_no_keyless_joins_or_row_wise_python_udfs(plans):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.mark.parametrize("query", ["risk_factors_job"])
def test_plans_upstream_of_materialized_result_are_captured(plans):
    assert "Join" not in plans[-1] and any("Join" in plan for plan in plans)


@pytest.mark.parametrize(
    "query, columns",
    [
        ("dim_year", "YearStart"),
        ("dim_location", "LocationID LocationAbbr LocationDesc"),
        ("missing_by_location_topic", "LocationID Topic DataValue"),
        ("fact_national_trends", "YearStart LocationAbbr Topic DataValue"),
        (
            "series_gap_fill",
            "YearStart LocationID Question DataValue StratificationCategory1",
        ),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan, columns):
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    "query, condition",
    [
        ("fact_observations", "IsNotNull(DataValue)"),
        ("demographic_rows", "In(StratificationCategory1"),
        ("risk_rows", "In(Topic"),
        ("risk_condition_correlation", "In(Topic"),
        ("state_rankings", "EqualTo(StratificationCategory1,Overall)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, condition):
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan)
    assert condition in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        "dim_location",
        "fact_county_prevalence",
        "location_calendar_changes",
        "risk_condition_correlation",
        "state_risk_correlation",
        "subgroup_range_check",
        "unmatched_condition_keys",
    ],
)
def test_plan_has_partial_aggregation_before_shuffle_and_no_joins(plan):
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert not [operator for operator in operators if "Join" in operator]

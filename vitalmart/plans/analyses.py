"""The four analyses and the gold tables that each of them defines.

Each analysis returns one lazy builder per table and computes nothing until a builder is called. Its
tables share aggregates of the observations, which are materialized on first use. Only row-level
tables rescan the observations, and they read only the columns they need.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from vitalmart.concurrency import once
from vitalmart.operators import disparities, locations, risk, star, trends
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.sources.scratch import materialize

TableBuilder = Callable[[], DataFrame]

# Data quality findings, written to the reports folder rather than with the gold tables.
REPORTS = ("incomplete_periods",)


def overview_tables(
    observations: TableBuilder, settings: Settings = DEFAULTS
) -> dict[str, TableBuilder]:
    """Return builders for the star schema and the flagged topic averages per location."""
    name_variants = _materialize_once(
        lambda: locations.summarize_by_name_variant(observations())
    )
    labels = _materialize_once(lambda: observations().select(star.LABELS).distinct())
    return {
        "fact_observations": lambda: star.fact_observations(observations()),
        "dim_location": lambda: star.dim_location(name_variants()),
        "dim_topic": lambda: star.dim_topic(labels()),
        "dim_stratification": lambda: star.dim_stratification(labels()),
        "dim_year": lambda: star.dim_year(labels()),
        "fact_county_prevalence": lambda: locations.flag_averages(
            name_variants(), settings
        ),
    }


def trend_tables(
    observations: TableBuilder, settings: Settings = DEFAULTS
) -> dict[str, TableBuilder]:
    """Return builders for state and national trends, period quality and incomplete periods."""
    state_totals = _materialize_once(
        lambda: trends.compute_state_totals(observations())
    )
    period_totals = _materialize_once(
        lambda: trends.compute_period_totals(state_totals())
    )

    def build_state_trends() -> DataFrame:
        df = trends.state_trends(state_totals(), period_totals(), settings)
        return df.orderBy("LocationAbbr", "Topic", "YearStart")

    def build_national_trends() -> DataFrame:
        return trends.compute_national_trends(period_totals(), settings).orderBy(
            "Topic", "YearStart"
        )

    def build_quality_report() -> DataFrame:
        return trends.grade_period_quality(period_totals(), settings).orderBy(
            trends.PERIOD
        )

    return {
        "fact_state_trends": build_state_trends,
        "fact_national_trends": build_national_trends,
        "data_quality_report": build_quality_report,
        "incomplete_periods": lambda: trends.incomplete_periods(
            period_totals()
        ).orderBy(trends.PERIOD),
    }


def disparity_tables(
    observations: TableBuilder, settings: Settings = DEFAULTS
) -> dict[str, TableBuilder]:
    """Return builders for the demographic pivot table, dimension and consistency report."""
    totals = _materialize_once(
        lambda: disparities.compute_group_totals(observations(), settings)
    )

    def build_consistency_report() -> DataFrame:
        return disparities.build_consistency_report(observations(), totals(), settings)

    return {
        "fact_disparities_pivot": lambda: disparities.pivot_groups(totals()),
        "dim_demographic": lambda: disparities.dim_demographic(totals()),
        "quality_disparities_report": build_consistency_report,
    }


def risk_tables(
    observations: TableBuilder, settings: Settings = DEFAULTS
) -> dict[str, TableBuilder]:
    """Return builders for risk-condition pairs, their correlations and the join coverage report."""
    summary = _materialize_once(
        lambda: risk.summarize_join_sides(observations(), settings)
    )

    def build_correlations() -> DataFrame:
        return risk.compute_topic_correlations(summary(), settings).orderBy(
            desc("N"), *risk.TOPIC_PAIR_KEY
        )

    return {
        "fact_risk_condition_pairs": lambda: risk.join_risk_condition_pairs(
            observations(), summary(), settings
        ),
        "risk_condition_correlation": build_correlations,
        "quality_risk_join_report": lambda: risk.build_join_report(summary(), settings),
    }


ANALYSES = {
    "overview": overview_tables,
    "trends": trend_tables,
    "disparities": disparity_tables,
    "risk_factors": risk_tables,
}


def _materialize_once(builder: TableBuilder) -> TableBuilder:
    return once(lambda: materialize(builder()))

"""Model-based queries with no SQL equivalent; tests use NumPy references and held-out accuracy."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.models import profiles, regression
from vitalmart.models.forecast import forecast_year
from vitalmart.models.imputation import impute_cells
from vitalmart.models.screening import screen_areas
from vitalmart.operators.nearest import find_nearest_areas
from vitalmart.operators.series import compute_area_values
from vitalmart.sources import tables


def adjusted_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate national trends, adjusting for changes in which areas report each year."""
    return regression.estimate_year_effects(
        compute_area_values(tables.observations(spark, data_dir), rounded=False)
    )


def condition_risk_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each condition on inactivity, controlling for smoking and year."""
    return regression.fit_condition_regressions(tables.observations(spark, data_dir))


def peer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's five nearest neighbors nationwide by health profile."""
    profiles_df, features, _ = _load_profiles(spark, data_dir)
    return find_nearest_areas(profiles_df, features)


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into four clusters by health profile."""
    return profiles.cluster_profiles(_load_profiles(spark, data_dir))


def profile_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each area's health profile onto the first two principal components."""
    return profiles.compute_principal_components(_load_profiles(spark, data_dir))


def next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's 2023 indicators from prior years and include the actual values."""
    return forecast_year(
        compute_area_values(tables.observations(spark, data_dir), rounded=False), 2023
    )


def withheld_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed values, plus a 10% holdout of known values for evaluation."""
    return impute_cells(tables.observations(spark, data_dir))


def high_prevalence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area's probability of high diabetes prevalence from its other indicators."""
    return screen_areas(
        tables.observations(spark, data_dir), tables.places(spark, data_dir)
    )


def _load_profiles(spark: SparkSession, data_dir: str) -> profiles.Profiles:
    return profiles.build_standardized_profiles(tables.observations(spark, data_dir))

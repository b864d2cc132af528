"""Spatial queries: autocorrelation, hotspot clusters, imputation and area mergers."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import spatial
from vitalmart.operators.series import compute_area_values
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables

_ADJACENCY_SQL = """
SELECT LocationID AS Here, NeighborID AS There FROM borders WHERE LocationID <> NeighborID
UNION
SELECT NeighborID, LocationID FROM borders WHERE LocationID <> NeighborID
"""


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spatial autocorrelation (Moran's I) for each indicator and year."""
    area_values_df = compute_area_values(tables.observations(spark, data_dir))
    return spatial.compute_morans_i(area_values_df, tables.borders(spark, data_dir))


SPATIAL_AUTOCORRELATION_SQL = f"""
WITH centered AS (
    SELECT *, AreaValue - avg(AreaValue) OVER (PARTITION BY Question, YearStart) AS z
    FROM ({sql.ROUNDED_AREA_VALUES})
), pairs AS (
    SELECT a.Question, a.YearStart, count(*) AS Borders, avg(a.z * b.z) AS Product
    FROM ({_ADJACENCY_SQL})
    JOIN centered a ON a.LocationID = Here
    JOIN centered b
        ON b.LocationID = There AND b.Question = a.Question AND b.YearStart = a.YearStart
    WHERE Here < There
    GROUP BY ALL
)
SELECT Question, YearStart, count(*) AS AreaCount, coalesce(max(Borders), 0) AS BorderCount,
    CASE WHEN min(AreaValue) < max(AreaValue) THEN max(Product) / avg(z * z) END AS MoransI
FROM centered
LEFT JOIN pairs USING (Question, YearStart)
GROUP BY ALL
"""


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent areas where an indicator is well above the national mean."""
    return spatial.hotspot_clusters(
        tables.observations(spark, data_dir), tables.borders(spark, data_dir)
    )


HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE used AS (
    FROM observations
    WHERE StratificationCategory1 = 'Overall' AND LocationID IS NOT NULL AND DataValue IS NOT NULL
), hot AS (
    SELECT Question, LocationID, AreaAvg
    FROM (SELECT Question, LocationID, {sql.rounded_mean()} AS AreaAvg FROM used GROUP BY ALL)
    JOIN (SELECT Question, {sql.rounded_mean()} AS Nation FROM used GROUP BY ALL) USING (Question)
    WHERE {sql.to_decimal("AreaAvg")} > 1.1 * {sql.to_decimal("Nation")}
), links AS MATERIALIZED (
    SELECT Question, Here, There FROM ({_ADJACENCY_SQL}) JOIN hot ON LocationID = There
), reached AS (
    SELECT Question, LocationID, LocationID AS Here FROM hot
    UNION
    SELECT Question, LocationID, There FROM reached JOIN links USING (Question, Here)
)
SELECT Question, LocationID, AreaAvg, min(Here) AS ClusterID, count(*) AS ClusterSize
FROM hot
JOIN reached USING (Question, LocationID)
GROUP BY ALL
"""


def spatial_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute disease values for non-reporting areas by propagating values from neighbors."""
    return spatial.impute_from_neighbors(
        tables.observations(spark, data_dir), tables.borders(spark, data_dir)
    )


def location_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged area to its current successor so their histories can be pooled."""
    return spatial.resolve_successors(
        tables.places(spark, data_dir), tables.observations(spark, data_dir)
    )


LOCATION_SUCCESSORS_SQL = """
WITH RECURSIVE traced AS (
    SELECT Last AS LocationID, Last AS CurrentID, 0 AS Hops
    FROM (
        SELECT coalesce(SuccessorID, LocationID) AS Last FROM places
        EXCEPT
        SELECT LocationID FROM places WHERE SuccessorID IS NOT NULL
    )
    UNION ALL
    SELECT places.LocationID, CurrentID, Hops + 1
    FROM traced
    JOIN places ON SuccessorID = traced.LocationID
), counted AS (
    SELECT LocationID, CurrentID, Hops, count(DataValue) AS OwnRecords
    FROM places
    LEFT JOIN traced USING (LocationID)
    LEFT JOIN observations USING (LocationID)
    GROUP BY ALL
)
SELECT *, CASE WHEN CurrentID IS NOT NULL
    THEN CAST(sum(OwnRecords) OVER (PARTITION BY CurrentID) AS BIGINT) END AS PooledRecords
FROM counted
"""

"""Tests that surrogate keys are stable and compaction rewrites files without changing rows."""

import itertools
import math

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    to_pandas,
    parametrize_query,
)
from tests.files import get_data_file_mtimes
from tests.rows import observations
from tests.test_storage import fail_after_moves
from vitalmart.plans.compaction import BronzeTable, compact_and_describe
from vitalmart.plans.keyed_star import KeyedStarSchema
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables

VALUE_SUM_SQL = f"CAST(sum({sql.to_decimal('DataValue')}) AS DOUBLE) AS ValueSum"
DIMENSION_MEMBERS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS Dimension, {first}::VARCHAR AS Part1, {second}::VARCHAR AS Part2,
        min(if(YearStart = 2023, 1, 2)) AS FirstLoad, count(DataValue) AS FactRows, {VALUE_SUM_SQL}
    FROM observations GROUP BY ALL"""
    for name, first, second in [
        ("location", "LocationID", "NULL"),
        ("topic", "Topic", "Question"),
        ("stratification", "StratificationCategory1", "Stratification1"),
    ]
)
YEARLY_TOTALS_SQL = f"""
SELECT YearStart, count(*) AS RowCount, count(DISTINCT LocationID) AS LocationCount, {VALUE_SUM_SQL}
FROM observations GROUP BY ALL
"""


@parametrize_query("star_surrogate_keys", "medium", "awkward")
def test_surrogate_keys_are_unique_stable_and_cover_all_facts(result, data, tables):
    assert_matches_sql(
        result.drop_columns(["MemberKey", "EarlierKey"]),
        DIMENSION_MEMBERS_SQL,
        data[tables],
    )
    members = to_pandas(result)
    assert members.MemberKey.notna().all()
    assert not members.duplicated(["Dimension", "MemberKey"]).any()
    assert members.EarlierKey.equals(members.MemberKey.where(members.FirstLoad == 1))


def test_load_is_idempotent_and_recovers_from_failure(spark, tmp_path):
    star = KeyedStarSchema(spark, str(tmp_path))
    first_df = observations(spark, {})
    second_df = observations(spark, {}, {"LocationID": None})
    star.load(first_df, 1)
    with fail_after_moves(2), pytest.raises(ConnectionError):
        star.load(second_df, 2)
    star.load(second_df, 2)
    file_mtimes = get_data_file_mtimes(tmp_path)
    star.load(first_df, 1)
    assert get_data_file_mtimes(tmp_path) == file_mtimes
    locations_df = star.members("location").withColumnRenamed(
        "MemberKey", "LocationKey"
    )
    assert_rows_equal(
        star.facts().join(locations_df, "LocationKey").select("LocationID"),
        zip([1, 1, None]),
    )


def test_compaction_is_idempotent_and_recovers_from_failure(spark, data, tmp_path):
    df = tables.observations(spark, data["awkward"])
    bronze = BronzeTable(spark, str(tmp_path), rows_per_file=150)
    bronze.append(df.repartition(3))
    with fail_after_moves(9), pytest.raises(ConnectionError):
        bronze.compact()
    assert to_multiset(bronze.read()) == to_multiset(df)
    bronze.compact()
    file_mtimes = get_data_file_mtimes(tmp_path)
    yearly_stats = compact_and_describe(bronze).toArrow()
    assert_matches_sql(
        yearly_stats.select(range(4)), YEARLY_TOTALS_SQL, data["awkward"]
    )
    assert get_data_file_mtimes(tmp_path) == file_mtimes and to_multiset(
        bronze.read()
    ) == to_multiset(df)

    for _, partition_files in itertools.groupby(
        file_mtimes, key=lambda path: path.parent
    ):
        ids_per_file = [
            pq.ParquetFile(path).read(["LocationID"])["LocationID"]
            for path in partition_files
        ]
        assert all(0 < len(ids) <= 150 for ids in ids_per_file)
        assert len(ids_per_file) <= 2 * math.ceil(sum(map(len, ids_per_file)) / 150)
        ids_in_file_order = [
            location_id
            for ids in ids_per_file
            for location_id in ids.drop_null().to_pylist()
        ]
        assert ids_in_file_order == sorted(ids_in_file_order)

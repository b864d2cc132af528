"""A star schema whose dimensions have surrogate keys that are stable across loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftleft

from vitalmart.concurrency import run_concurrently
from vitalmart.functions.columns import all_not_null, join_null_safe, union_all
from vitalmart.functions.exact import exact_sum, total_to_double
from vitalmart.skew import lookup
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.schemas import OBSERVATIONS, to_ddl
from vitalmart.sources.scratch import materialize_with_metric, scratch_scope

# Natural key columns of each dimension. Key comparisons are null-safe.
DIMENSIONS = {
    "location": ["LocationID"],
    "topic": ["Topic", "Question"],
    "stratification": ["StratificationCategory1", "Stratification1"],
}

_FACT_KEYS = {dimension: f"{dimension.capitalize()}Key" for dimension in DIMENSIONS}


class KeyedStarSchema:
    """Three dimensions and a fact table, each with one immutable partition per load.

    New dimension members are written before facts to preserve referential integrity. Loads are
    idempotent: rerunning a complete or partial load writes only its missing partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        def make_table(name: str, schema: dict[str, str]) -> PartitionedTable:
            return PartitionedTable(
                spark, f"{path}/{name}", to_ddl(schema | {"Load": "int"}), "Load"
            )

        def make_dimension_table(name: str) -> PartitionedTable:
            key_schema = {column: OBSERVATIONS[column] for column in DIMENSIONS[name]}
            return make_table(f"dim_{name}", key_schema | {"MemberKey": "bigint"})

        foreign_keys = dict.fromkeys(_FACT_KEYS.values(), "bigint")
        self._spark = spark
        self._dimensions = {name: make_dimension_table(name) for name in DIMENSIONS}
        self._facts = make_table(
            "facts", {"YearStart": "int", "DataValue": "double", **foreign_keys}
        )

    def load(self, observations: DataFrame, load_id: int) -> None:
        """Write the new dimension members and the facts with non-null values under ``load_id``."""
        with scratch_scope():
            jobs = [
                partial(self._add_members, name, observations, load_id)
                for name in DIMENSIONS
            ]
            run_concurrently(self._spark, jobs)
            if self._facts.has_partition(load_id):
                return
            facts = observations.filter(all_not_null("DataValue"))
            for name, natural_key in DIMENSIONS.items():
                key_lookup = self.members(name).selectExpr(
                    *natural_key, f"MemberKey AS {_FACT_KEYS[name]}"
                )
                facts = lookup(facts, key_lookup, natural_key, null_safe=True)
            facts = facts.select("YearStart", "DataValue", *_FACT_KEYS.values())
            self._facts.replace_partition(facts, load_id)

    def members(self, dimension: str) -> DataFrame:
        """Read a dimension, including each ``MemberKey`` and the ``Load`` that inserted it."""
        return self._dimensions[dimension].read()

    def facts(self) -> DataFrame:
        """Read the current fact table."""
        return self._facts.read()

    def directory(self) -> DataFrame:
        """Union the members of all dimensions, with natural keys cast to two string columns."""

        def normalize_members(name: str) -> DataFrame:
            first_col, second_col = [*DIMENSIONS[name], "NULL"][:2]
            return self.members(name).selectExpr(
                f"'{name}' AS Dimension",
                f"string({first_col}) AS Part1",
                f"string({second_col}) AS Part2",
                "MemberKey",
                "Load AS FirstLoad",
            )

        return union_all([normalize_members(name) for name in DIMENSIONS])

    def usage(self) -> DataFrame:
        """Return the fact row count and exact value sum per ``Dimension`` and ``MemberKey``."""
        foreign_keys = [
            col(key).alias(dimension) for dimension, key in _FACT_KEYS.items()
        ]
        return (
            self.facts()
            .unpivot("DataValue", foreign_keys, "Dimension", "MemberKey")
            .groupBy("Dimension", "MemberKey")
            .agg(count("*").alias("FactRows"), exact_sum("DataValue").alias("ValueSum"))
            .withColumn("ValueSum", total_to_double("ValueSum"))
        )

    def _add_members(
        self, dimension: str, observations: DataFrame, load_id: int
    ) -> None:
        """Insert new members, interleaving surrogate keys across tasks above the current maximum."""
        table = self._dimensions[dimension]
        natural_key = DIMENSIONS[dimension]
        if table.has_partition(load_id):
            return
        existing = table.read()
        new_members = join_null_safe(
            observations.select(natural_key).distinct(), existing, natural_key, "anti"
        )
        id_exprs = (
            "spark_partition_id() AS Task",
            "monotonically_increasing_id() AS Serial",
        )
        new_members, max_partition_id = materialize_with_metric(
            new_members.selectExpr("*", *id_exprs), F.max("Task")
        )
        row_index = col("Serial") - shiftleft(col("Task").cast("long"), 33)
        max_key = coalesce(existing.select(F.max("MemberKey")).scalar(), lit(0))
        surrogate_key = (
            max_key + 1 + row_index * ((max_partition_id or 0) + 1) + col("Task")
        )
        table.replace_partition(
            new_members.select(*natural_key, surrogate_key.alias("MemberKey")), load_id
        )

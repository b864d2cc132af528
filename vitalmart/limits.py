"""Size thresholds at which jobs switch strategy. Session overrides do not affect results."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    """An integer Spark session config option and its default."""

    option: str
    default: int

    def value_for(self, df: DataFrame) -> int:
        """Return the limit configured in the DataFrame's session."""
        return int(df.sparkSession.conf.get(self.option, str(self.default)))


# Maximum uncompressed size of a lookup table that is broadcast.
BROADCAST_BYTES = Limit("spark.vitalmart.broadcastBytes", 64 * 2**20)

# A key with more rows than this is a hot key, and its rows are split across several tasks.
ROWS_PER_GROUP = Limit("spark.vitalmart.rowsPerGroup", 100_000)

# Output rows per task in a many-to-many join.
PAIRS_PER_TASK = Limit("spark.vitalmart.pairsPerTask", 4_000_000)

# Edges held in memory per task when merging connected components.
EDGES_PER_TASK = Limit("spark.vitalmart.edgesPerTask", 500_000)

# An area with more borders than this is a hub, and its borders are split across several tasks.
BORDERS_PER_AREA = Limit("spark.vitalmart.bordersPerArea", 64)

# Names from each side held in memory per task during fuzzy matching.
NAMES_PER_TASK = Limit("spark.vitalmart.namesPerTask", 25_000)

# Rows per task in high-cardinality aggregations, where nearly every row is its own group.
ROWS_PER_TASK = Limit("spark.vitalmart.rowsPerTask", 1_000_000)

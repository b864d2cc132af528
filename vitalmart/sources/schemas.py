"""Input table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

OBSERVATIONS = {
    "YearStart": "int",
    "LocationID": "bigint",
    "LocationAbbr": "string",
    "LocationDesc": "string",
    "DataSource": "string",
    "Topic": "string",
    "Question": "string",
    "DataValueUnit": "string",
    "DataValue": "double",
    "LowConfidenceLimit": "double",
    "HighConfidenceLimit": "double",
    "StratificationCategory1": "string",
    "Stratification1": "string",
    "DataValueFootnote": "string",
}

# Bronze columns required to build the gold tables.
GOLD_INPUT_COLUMNS = [
    "YearStart",
    "LocationID",
    "LocationAbbr",
    "LocationDesc",
    "Topic",
    "Question",
    "DataValue",
    "StratificationCategory1",
    "Stratification1",
]

EXPORT_LINES = {
    "LineID": "bigint",
    "FileID": "bigint",
    "LineNo": "int",
    "LineText": "string",
}

REVISIONS = {
    "RevisionID": "bigint",
    "IssuedAt": "timestamp",
    "ReceivedAt": "timestamp",
    "ChangeType": "string",
    "YearStart": "int",
    "LocationID": "bigint",
    "LocationAbbr": "string",
    "LocationDesc": "string",
    "DataSource": "string",
    "Topic": "string",
    "Question": "string",
    "DataValue": "double",
    "StratificationCategory1": "string",
    "Stratification1": "string",
}

PLACES = {
    "LocationID": "bigint",
    "LocationName": "string",
    "StateAbbr": "string",
    "RegionName": "string",
    "Setting": "string",
    "SuccessorID": "bigint",
}

BORDERS = {"LocationID": "bigint", "NeighborID": "bigint"}

POPULATIONS = {
    "LocationID": "bigint",
    "YearStart": "int",
    "AgeGroup": "string",
    "Population": "bigint",
}

INDICATORS = {
    "Question": "string",
    "Topic": "string",
    "DataValueUnit": "string",
    "LowestAllowed": "double",
    "HighestAllowed": "double",
    "HigherIsWorse": "boolean",
}

# Natural key of a measurement. It is not unique: values are sometimes published twice.
MEASUREMENT_KEY = [
    "YearStart",
    "LocationID",
    "DataSource",
    "Question",
    "StratificationCategory1",
    "Stratification1",
]

# Stratification category for values that cover an area's entire population.
OVERALL = "Overall"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())

"""Builders for small input tables. Tests specify only the columns they care about."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from vitalmart.sources import schemas

TABLE_SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "export_lines": schemas.EXPORT_LINES,
    "reissue_lines": schemas.EXPORT_LINES,
    "revisions": schemas.REVISIONS,
    "places": schemas.PLACES,
    "borders": schemas.BORDERS,
    "populations": schemas.POPULATIONS,
    "indicators": schemas.INDICATORS,
}

DEFAULT_OBSERVATION = dict.fromkeys(schemas.OBSERVATIONS) | {
    "YearStart": 2020,
    "LocationID": 1,
    "LocationAbbr": "AA",
    "LocationDesc": "Alder",
    "DataSource": "Register",
    "Topic": "Diabetes",
    "Question": "Diagnosed",
    "DataValueUnit": "%",
    "DataValue": 1.0,
    "StratificationCategory1": "Overall",
    "Stratification1": "Overall",
}
RISK_FIELDS = {"Topic": "Physical Activity", "Question": "Inactive adults"}
CSV_HEADER = ",".join(schemas.OBSERVATIONS)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_hour(hours):
    """Return the timestamp ``hours`` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def group(category, name, value=1.0, **overrides):
    """Return the column overrides for an observation of one demographic group."""
    return dict(
        StratificationCategory1=category,
        Stratification1=name,
        DataValue=value,
        **overrides,
    )


def make_revision(revision_id, value, issued=None, received=None, **overrides):
    """Build an upsert revision, or a delete if ``value`` is "delete".

    ``issued`` and ``received`` are hour offsets that default to ``revision_id`` and
    ``issued`` respectively.
    """
    issued = revision_id if issued is None else issued
    return DEFAULT_OBSERVATION | {
        "RevisionID": revision_id,
        "IssuedAt": timestamp_at_hour(issued),
        "ReceivedAt": timestamp_at_hour(issued if received is None else received),
        "ChangeType": "delete" if value == "delete" else "upsert",
        "DataValue": None if value == "delete" else value,
        **overrides,
    }


def make_csv_line(**fields):
    """Build a CSV line, overriding the defaults with ``fields`` without quoting or escaping."""
    return ",".join(
        "" if value is None else str(value)
        for value in (DEFAULT_OBSERVATION | fields).values()
    )


def observations(spark, *rows):
    """Create an observations DataFrame from per-row overrides of ``DEFAULT_OBSERVATION``."""
    return table(spark, "observations", [DEFAULT_OBSERVATION | row for row in rows])


def revisions(spark, *rows):
    """Create a revision feed DataFrame from ``make_revision`` records."""
    return table(spark, "revisions", rows)


def table(spark, name, rows):
    """Create a DataFrame for the named input table from dicts. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow(TABLE_SCHEMAS[name], rows))


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"Key int, Value double"``."""
    column_types = dict(column.split() for column in schema_ddl.split(", "))
    return spark.createDataFrame(
        _to_arrow(column_types, [dict(zip(column_types, row)) for row in rows])
    )


def make_area_series(spark, values_by_area):
    """Create a time series DataFrame for one question from ``{area: {year: value}}``."""
    rows = [
        (area, "Q", *point)
        for area, values in values_by_area.items()
        for point in values.items()
    ]
    return make_df(
        spark,
        "LocationID bigint, Question string, YearStart int, AreaValue double",
        rows,
    )


def write_tables(output_dir, tables):
    """Write each list of dicts as a Parquet input table and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow(TABLE_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _to_arrow(column_types, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)

"""Tests for reading raw CSV deliveries. The malformed lines and footnote markers are synthetic."""

from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.files import get_data_file_mtimes, write_lines
from tests.rows import (
    CSV_HEADER,
    DEFAULT_OBSERVATION,
    make_csv_line,
    observations,
    table,
)
from vitalmart.functions.csv_fields import BYTE_ORDER_MARK
from vitalmart.operators.raw_lines import infer_column_types
from vitalmart.plans.intake import load_lines_strictly, validate_observations
from vitalmart.queries.catalog import discover_queries
from vitalmart.sources.delivery import open_delivery, read_delivery, restore_files


def make_export_lines_df(spark, *lines):
    rows = [
        {"LineID": line_no, "FileID": 1, "LineNo": line_no, "LineText": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    return table(spark, "export_lines", reversed(rows))


def test_parses_only_plain_decimal_strings_as_numbers(spark, tmp_path):
    invalid_numbers = [
        "~",
        "NaN",
        "<5",
        '"1,204.5"',
        "1e3",
        "5.",
        ".5",
        "٣",
        "Infinity",
        "",
    ]
    expected_by_text = dict.fromkeys(invalid_numbers, (None, None, None)) | {
        " +007 ": (7, 7, 7.0),
        "-2.50": (None, None, -2.5),
        "3000000000": (None, 3_000_000_000, 3e9),
    }
    lines = [
        make_csv_line(YearStart=text, LocationID=text, DataValue=text)
        for text in expected_by_text
    ]
    df = read_delivery(spark, write_lines(tmp_path / "a.csv", CSV_HEADER, *lines))
    assert_rows_equal(
        df.select("YearStart", "LocationID", "DataValue"), expected_by_text.values()
    )


def test_skips_only_headers_and_blank_lines(spark, tmp_path):
    quoted_line = make_csv_line(LocationDesc='" Al, ""der"" "')
    write_lines(
        tmp_path / "a.csv",
        BYTE_ORDER_MARK + CSV_HEADER,
        quoted_line,
        "",
        "  ",
        "2021,5,BB",
    )
    write_lines(
        tmp_path / "late" / "b.csv",
        CSV_HEADER,
        make_csv_line() + ",extra",
        make_csv_line(),
        end="\r\n",
    )
    df = read_delivery(spark, str(tmp_path))
    assert_rows_equal(
        df.select("YearStart", "LocationDesc", "DataValueFootnote"),
        [(2020, ' Al, "der" ', None), (2021, None, None), *[(2020, "Alder", None)] * 2],
    )


def test_parses_each_file_by_its_header_and_preserves_extra_columns(spark, tmp_path):
    fields = {" Geo.Point ": '"(1, 2)"', "YearEnd": "2021"} | dict(
        reversed(DEFAULT_OBSERVATION.items())
    )
    del fields["DataValueUnit"]
    line = ",".join(str(value or "") for value in fields.values())
    write_lines(
        tmp_path / "a.csv", BYTE_ORDER_MARK + ",".join(fields).upper(), line, end="\r\n"
    )
    write_lines(tmp_path / "b.csv", CSV_HEADER, make_csv_line())
    df = read_delivery(spark, str(tmp_path))
    assert df.columns == [*DEFAULT_OBSERVATION, "geo.point", "yearend"]
    without_unit = (DEFAULT_OBSERVATION | {"DataValueUnit": None}).values()
    assert_rows_equal(
        df,
        [
            (*without_unit, "(1, 2)", "2021"),
            (*DEFAULT_OBSERVATION.values(), None, None),
        ],
    )


def test_rejects_files_with_invalid_headers(spark, tmp_path):
    header_by_reason = {
        "has no header": "",
        "lacks Topic": CSV_HEADER.replace("Topic", "Subject"),
        "names a column twice": CSV_HEADER + ", topic",
    }
    for index, header in enumerate([*header_by_reason.values(), CSV_HEADER + ",,"]):
        write_lines(tmp_path / f"{index}.csv", header, make_csv_line(LocationID=index))
    with pytest.raises(ValueError, match="|".join(header_by_reason)):
        read_delivery(spark, str(tmp_path))
    delivery = open_delivery(spark, str(tmp_path))
    assert_rows_equal(delivery.rows.select("LocationID"), [(3,)])
    assert_rows_equal(delivery.refused().select("Reason"), zip(header_by_reason))


@pytest.mark.parametrize("by_position", [False, True])
def test_skips_only_first_line_of_file_with_multiple_splits(
    spark, tmp_path, by_position
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = [
        line
        for area in range(50)
        for line in (make_csv_line(LocationID=area), CSV_HEADER)
    ]
    df = read_delivery(
        session, write_lines(tmp_path / "a.csv", CSV_HEADER, *lines), by_position
    )
    assert_rows_equal(df.select("LocationID"), zip([*range(50), *[None] * 50]))


def test_parsing_is_consistent_across_batch_stream_build_and_strict_load(
    spark, tmp_path
):
    names = ["a\rb", "a\nb", "a\r\n"]
    lines = [
        "",
        *(make_csv_line(LocationDesc=f'"{name}"') for name in names),
        "\t",
        "  ",
    ]
    make_export_lines_df(spark, *lines).write.parquet(
        str(tmp_path / "export_lines.parquet")
    )
    queries = discover_queries()
    data_dir = str(tmp_path)

    batch_df = queries["bronze_csv_load"](spark, data_dir).select(
        "LocationDesc", "DataValue"
    )
    assert_rows_equal(batch_df, [*((name, 1.0) for name in names), (None, None)])
    streamed_df = queries["stream_csv_ingest"](spark, data_dir)
    assert_rows_equal(streamed_df.select("RowCount", "ValueCount"), [(4, 3)])
    row_counts = {
        row[0]: row[1] for row in queries["gold_layer_build"](spark, data_dir).collect()
    }
    assert (row_counts["fact_observations"], row_counts["fact_county_prevalence"]) == (
        3,
        4,
    )
    strict_result = load_lines_strictly(
        make_export_lines_df(spark, *lines), str(tmp_path / "strict")
    )
    assert (strict_result.accepted_rows, strict_result.rows_per_reason) == (
        3,
        {"field_count": 1},
    )


def test_restores_large_file_as_chunks_with_repeated_header(spark, tmp_path):
    lines = [make_csv_line(LocationID=area) for area in range(25)]
    restore_files(
        make_export_lines_df(spark, CSV_HEADER, *lines),
        str(tmp_path / "raw"),
        lines_per_file=10,
    )
    chunks = [
        path.read_text().splitlines() for path in get_data_file_mtimes(tmp_path / "raw")
    ]
    assert [chunk[0] for chunk in chunks] == [CSV_HEADER] * 3
    assert [line for chunk in chunks for line in chunk[1:]] == lines


def test_infers_string_type_when_any_value_is_non_numeric(spark):
    lines_df = make_export_lines_df(
        spark, f'{BYTE_ORDER_MARK}"a,b",c,d,e', "1,1,1, ,extra", " 2 ,1.5,~", "-3"
    )
    expected = [
        ("a,b", 3, "integer"),
        ("c", 2, "double"),
        ("d", 2, "string"),
        ("e", 0, "string"),
    ]
    assert_rows_equal(
        infer_column_types(lines_df),
        [(1, n, *row) for n, row in enumerate(expected, start=1)],
    )


def test_strict_load_accepts_valid_lines_and_quarantines_others_with_first_error(
    spark, tmp_path
):
    valid_lines = [
        make_csv_line(),
        make_csv_line(),
        make_csv_line(DataValue=" ", LowConfidenceLimit="~"),
    ]
    invalid_lines = {
        "x,5": "field_count",
        make_csv_line(LocationDesc="Alder, East"): "field_count",
        make_csv_line(YearStart=2**31, LocationID="x"): "bad_year",
        make_csv_line(LocationID="1.0", DataValue="~"): "bad_location",
        make_csv_line(DataValue="NaN"): "bad_value",
    }
    result = load_lines_strictly(
        make_export_lines_df(spark, CSV_HEADER, *valid_lines, " ", *invalid_lines),
        str(tmp_path),
    )
    assert_rows_equal(
        result.accepted.select("LineID", "DataValue"), [(2, 1.0), (3, 1.0), (4, None)]
    )
    assert_rows_equal(
        result.quarantined.select("LineText", "Reason"), invalid_lines.items()
    )
    assert (result.accepted_rows, result.rows_per_reason) == (
        3,
        Counter(invalid_lines.values()),
    )

    reload_result = load_lines_strictly(
        make_export_lines_df(spark, CSV_HEADER, make_csv_line()), str(tmp_path)
    )
    assert (reload_result.accepted.count(), reload_result.quarantined.count()) == (1, 0)


def test_validation_reports_first_error_and_allows_non_key_nulls(spark, tmp_path):
    places_df = table(spark, "places", [{"LocationID": 1, "StateAbbr": "AA"}])
    indicators_df = table(
        spark, "indicators", [DEFAULT_OBSERVATION | {"LowestAllowed": 0.0}]
    )
    null_fields = dict.fromkeys(["LocationAbbr", "Topic", "DataValueUnit", "DataValue"])
    row_by_reason = {
        "missing_key": {"YearStart": None, "LocationID": 2},
        "unknown_location": {"LocationID": 2, "Question": "Other"},
        "wrong_state": {"LocationAbbr": "aa", "Question": "Other"},
        "unknown_question": {"Question": "Other"},
        "wrong_topic": {"Topic": "Diabetes ", "DataValueUnit": "days"},
        "wrong_unit": {"DataValueUnit": "days", "DataValue": -1.0},
        "out_of_range": {"DataValue": -1.0, "LowConfidenceLimit": 2.0},
        "outside_interval": {"LowConfidenceLimit": 2.0},
    }
    invalid_rows = [
        row | {"DataSource": reason} for reason, row in row_by_reason.items()
    ]
    df = observations(spark, null_fields, {"DataValue": 0.0}, *invalid_rows)
    result = validate_observations(df, places_df, indicators_df, str(tmp_path))
    assert_rows_equal(result.accepted.select("DataValue"), [(None,), (0.0,)])
    assert_rows_equal(
        result.quarantined.select("DataSource", "Reason"),
        zip(row_by_reason, row_by_reason),
    )
    assert result.rows_per_reason == dict.fromkeys(row_by_reason, 1)

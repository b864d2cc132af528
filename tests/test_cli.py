"""Tests for the CLI and its settings file."""

import pytest

from tests.compare import assert_rows_equal
from tests.files import get_data_file_mtimes, read_without_spark, write_lines
from tests.rows import DEFAULT_OBSERVATION, observations
from vitalmart import GoldFolder, Settings
from vitalmart.cli import main
from vitalmart.plans.compaction import BronzeTable
from vitalmart.queries.catalog import discover_queries


def test_build_from_csv_with_custom_columns_then_query_tables(spark, tmp_path):
    fields = {"Geolocation": '"(1, 2)"'} | dict(reversed(DEFAULT_OBSERVATION.items()))
    line = ",".join(str(value or "") for value in fields.values())
    raw_path = write_lines(tmp_path / "raw.csv", ",".join(fields), line, line)
    settings_path = write_lines(tmp_path / "settings.json", '{"min_period_records": 2}')
    gold_dir = str(tmp_path / "gold")
    result_dir = str(tmp_path / "answer")

    main(
        [
            "build",
            raw_path,
            gold_dir,
            "--analyses",
            "trends",
            "--settings",
            settings_path,
        ]
    )
    assert len(GoldFolder(spark, gold_dir).names()) == 3
    main(["sql", gold_dir, "SELECT * FROM data_quality_report", "--result", result_dir])
    assert_rows_equal(
        read_without_spark(result_dir), [(2020, "Diabetes", 2, 1, "VALID")]
    )


def test_build_fails_when_header_is_missing_required_column(spark, tmp_path):
    raw_path = write_lines(tmp_path / "raw.csv", "YearStart,DataValue", "2020,1")
    with pytest.raises(ValueError, match="lacks LocationID"):
        main(["build", raw_path, str(tmp_path / "gold")])
    assert not (tmp_path / "gold").exists()


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_run_prints_result_and_writes_tables_to_output_dir(
    spark, data, tmp_path, capsys
):
    main(
        [
            "run",
            "approx_location_coverage",
            data["small"],
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "AreasToDate" in capsys.readouterr().out
    assert GoldFolder(spark, str(tmp_path)).names() == ["coverage_sketches"]
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["run", "dim_year", data["small"], "--output-dir", str(tmp_path)])


def test_compact_merges_small_year_partition_into_one_file(spark, tmp_path):
    for _ in range(3):
        BronzeTable(spark, str(tmp_path)).append(observations(spark, {}))
    main(["compact", str(tmp_path)])
    assert (
        len(get_data_file_mtimes(tmp_path)) == 1
        and read_without_spark(tmp_path).num_rows == 3
    )


def test_stream_processes_available_files(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    observations(spark, {"DataValue": 12.34}).write.parquet(input_dir)
    main(["stream", "state_trends", input_dir, job_dir, "--state-partitions", "1"])
    assert "12.34" in capsys.readouterr().out


def test_settings_file_overrides_only_specified_keys():
    settings = Settings.from_json(
        '{"mismatch_tolerance": 5, "risk_terms": ["sitting"]}'
    )
    assert settings == Settings(mismatch_tolerance=5.0, risk_terms=("sitting",))


@pytest.mark.parametrize(
    "text",
    [
        "[]",
        '{"tolerance": 1}',
        '{"risk_topics": "Smoking"}',
        '{"condition_topics": []}',
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)

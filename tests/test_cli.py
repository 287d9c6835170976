"""Tests for the CLI, run in the shared test Spark session."""

from pathlib import Path

import pytest

from staymix.catalog import QUERIES
from staymix.cli import main
from staymix.sources.avro import read_avro
from staymix.sources.search import BulkIndexWriter
from staymix.streaming.feeds import document_schema
from tests.support import (
    HISTORY_STAY_DATES,
    LandingFolder,
    collect_multiset,
    make_bookings,
    make_warm_weather,
)


def options(base_dir, *names):
    return [f"--{name}={base_dir / name}" for name in names]


@pytest.fixture
def landing(spark, tmp_path):
    make_warm_weather(spark).write.parquet(str(tmp_path / "weather"))
    landing = LandingFolder(spark, tmp_path / "bookings")
    landing.receive(make_bookings(spark, HISTORY_STAY_DATES, {"srch_children_cnt": 0}))
    return landing


def test_every_query_is_listed_and_in_the_readme(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in QUERIES
        if f" {name} " not in stdout or f"`{name}`" not in readme
    ] == []


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables=anywhere"])
    assert "invalid choice" in capsys.readouterr().err


@pytest.mark.parametrize("output", ["bookings", "bookings/.."])
def test_rejects_output_path_that_would_overwrite_input(
    spark, landing, tmp_path, output
):
    with pytest.raises(SystemExit, match="must not hold --bookings"):
        main(
            ["compact", f"--bookings={landing.folder}", f"--output={tmp_path / output}"]
        )
    assert read_avro(spark, landing.folder).count() == 2


def test_query_writes_full_result_regardless_of_show_limit(
    spark, folders, results, tmp_path
):
    main(
        [
            "query",
            "hotel_idle_days",
            "--tables",
            folders["awkward"],
            "--show=1",
            *options(tmp_path, "output"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "output")).count()
        == results.table("hotel_idle_days", "awkward").num_rows
    )


def test_second_run_resumes_from_checkpoint(spark, landing, tmp_path):
    path_args = options(tmp_path, "bookings", "weather", "output", "checkpoints")
    command = [
        "run",
        *path_args,
        "--all-parties",
        "--window-seconds=60",
        "--lateness-seconds=30",
    ]
    index = BulkIndexWriter(
        spark, str(tmp_path / "output" / "search"), "hotel-stays", document_schema()
    )
    main(command)
    assert index.documents().isEmpty()
    landing.receive(
        make_bookings(
            spark,
            {"date_time": "2017-01-01 00:00:59"},
            {"date_time": "2017-01-01 00:01:30"},
        )
    )
    main(command)
    assert collect_multiset(index.documents(), "end", "cnt_short_stay") == {
        ("2017-01-01T00:01:00.000+0000", 2): 1
    }
    assert read_avro(spark, str(tmp_path / "output" / "snapshot")).count() == 2
    assert spark.read.parquet(str(tmp_path / "output" / "report")).count() == 1
    with pytest.raises(ValueError, match="other checkpoints"):
        main([*command, f"--checkpoints={tmp_path / 'elsewhere'}"])


@pytest.mark.parametrize(
    ("command", "folders", "written"),
    [
        ("backfill", ["weather"], "year=2016"),
        ("ingest", ["hotels", "quarantine"], "check_in_month=2017-01"),
        ("compact", [], "month=undated"),
    ],
)
def test_batch_commands_write_expected_partition(
    spark, landing, tmp_path, command, folders, written
):
    spark.range(3).write.parquet(str(tmp_path / "hotels"))
    main([command, *options(tmp_path, "bookings", "output", *folders)])
    assert not spark.read.parquet(str(tmp_path / "output" / written)).isEmpty()


@pytest.mark.parametrize(
    ("job", "shown"),
    [
        ("running-totals", "|1|1|1|0|1|1|0|0|2|Shortstay|"),
        ("leaderboard", "|2017-01-01|1|1|1|"),
    ],
)
def test_streaming_job_processes_landing_files(
    spark, landing, tmp_path, capsys, job, shown
):
    input_args = options(tmp_path, "bookings", "weather")
    main(["baseline", *input_args, f"--output={tmp_path / 'baseline'}"])
    landing.receive(make_bookings(spark, {}))
    main(["follow", job, *input_args, *options(tmp_path, "baseline", "output")])
    assert shown in capsys.readouterr().out.replace(" ", "")

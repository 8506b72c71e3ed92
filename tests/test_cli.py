import functools
import json
import os
from unittest import mock

import pytest

from skyledger import cli
from skyledger.operators.quality import QualityError
from skyledger.queries import plain_sql
from skyledger.sources.inputs import read_input
from skyledger.streaming import averages, landing, replay, sources
from tests import awkward
from tests.builders import make_input_df, message, reading, values, write_tables
from tests.compare import assert_matches_sql
from tests.stops import SimulatedCrash

CLOCK_ARGS = ("--clock", "2026-02-28T12:30")
STREAMS = """
    averages snapshot readings windows landing distinct sessions bands departures matches
""".split()


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("source"), **awkward.generate_tables(seed=5)
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.execute(spark, cli.parse(args))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_pipeline_runs_end_to_end(run, source, target):
    import_args = ("--source", source, "--target", target)
    warehouse_args = ("--source", target, "--target", target)
    fetched = run("fetch", *import_args, "--provider", source)
    assert {"ok", "no_reply"} < {row["outcome"] for row in fetched}
    (ingest_report,), (backfill_report,) = run(
        "ingest", *warehouse_args, *CLOCK_ARGS
    ), run("backfill", *import_args, *CLOCK_ARGS)
    (dedup_report,) = run("deduplicate", "--target", target)
    assert (
        dedup_report["rows_read"]
        == ingest_report["rows_inserted"] + backfill_report["rows_inserted"]
    )
    assert {row["action"] for row in run("merge", *import_args)} == {
        "inserted",
        "updated",
    }
    assert len(run("build-models", *warehouse_args, *CLOCK_ARGS)) == 6
    assert run("update-daily", *warehouse_args) == [{"rows_written": 0}]
    assert (
        run("history", "Tessovra", "--source", target, *CLOCK_ARGS)[-1]["date"]
        == "2026-02-28"
    )
    assert (
        len(run("show", "--target", target, "--table", "hourly_rollup", "--rows", "3"))
        == 3
    )


def test_poll_refreshes_live_tables(spark, run, source, target):
    (table_names,) = run("publish-live", "--target", target)
    polls = run("poll", "--source", source, "--target", target, "--provider", source)
    assert {row["status"] for row in polls} == {"stored", "blocked", "failed"}
    assert "Tessovra" in values(spark.table(table_names["current"]), "city")


def test_maintenance_commands_on_imported_warehouse(spark, run, source, target):
    for command in (
        "import-observations",
        "import-archive",
        "refresh-rollup",
        "merge-rollups",
    ):
        run(command, "--source", source, "--target", target)
    run("refresh-archive", "--source", target, "--target", target)
    table_args = ("--target", target, "--table", "raw_weather")
    run("register", *table_args)
    months = run("expire", "--target", target, *CLOCK_ARGS)
    assert months[0]["rows_expired"] > 0
    (registered,) = run("register", *table_args)
    assert spark.table(registered["table"]).count() == sum(
        month["rows_kept"] for month in months
    )
    assert all(
        month["files_before"] == month["files_after"]
        for month in run("compact", *table_args)
    )
    unused_partitions = sorted(
        path.rpartition("/")[2] for path in run("unused-folders", *table_args)
    )
    assert unused_partitions == ["month=202401", "month=202402"]


def test_queries_print_or_export_results(spark, run, source, target):
    assert [row["city"] for row in run("cities", "--source", source)] == sorted(
        set(awkward.CITIES)
    )
    assert len(run("current", "--source", source, "--city", "Lonely")) == 1
    (stats,) = run(
        "stats", "--source", source, "--city", "", "--rain-term", "hail", *CLOCK_ARGS
    )
    assert stats["rainy_days"] == 0
    assert "wind_rose" in [row["name"] for row in run("list-queries")]
    assert run("query", "wind_rose", "--source", source, "--output", target) == []
    assert spark.read.parquet(target).count() > 0


def test_exports_result_to_database(spark, run, source, database):
    run(
        "cities",
        "--source",
        source,
        "--output",
        database,
        "--sink-option",
        "dbtable=cities",
    )
    assert spark.read.jdbc(database, "cities").count() == len(set(awkward.CITIES))


@pytest.mark.parametrize("job", STREAMS)
def test_streams_process_available_data_and_stop(run, source, tmp_path, job):
    extra_args = {
        "snapshot": CLOCK_ARGS,
        "departures": ("--archive", source),
        "matches": ("--polls", source),
    }
    path_args = (
        "--sink",
        str(tmp_path / "sink"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    )
    batches = run(
        f"stream-{job}", "--source", source, *path_args, *extra_args.get(job, ())
    )
    assert batches[0]["rows_read"] > 0
    assert list((tmp_path / "sink").rglob("*.parquet"))


def test_replay_is_idempotent(spark, run, source, tmp_path, target):
    path_args = (
        "--source",
        source,
        "--sink",
        target,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    )
    for _ in range(2):
        run("stream-distinct", *path_args, "--disorder", "5")
    deduplicated_df = landing.read_deduplicated(spark, target)
    assert assert_matches_sql(
        deduplicated_df, plain_sql()["stream_deduplicate"], source
    )


def test_windows_match_sql_for_unordered_files_across_micro_batches(
    spark, run, source, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(sources, "BYTES_PER_CORE", 1)
    monkeypatch.setattr(replay, "ROWS_PER_CORE", 40)
    input_dir = str(tmp_path / "unordered")
    read_input(spark, source, "weather_messages").repartition(4).write.parquet(
        input_dir
    )
    path_args = (
        "--source",
        input_dir,
        "--sink",
        target,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    )
    assert len(run("stream-windows", *path_args)) > 2
    windows_df = averages.read_window_averages(spark, target)
    assert assert_matches_sql(windows_df, plain_sql()["stream_window_averages"], source)


def test_long_running_ordered_stream_ingests_new_files(spark, run, tmp_path, target):
    input_dir = tmp_path / "inbox"
    offsets = iter(range(2))

    def write_next_file(_=None):
        if (offset := next(offsets, None)) is None:
            raise SimulatedCrash
        messages_df = make_input_df(
            spark, "weather_messages", [message(offset, f"City {offset}", "2024-01-01")]
        )
        messages_df.write.mode("append").parquet(str(input_dir))

    write_next_file()
    path_args = (
        "--source",
        str(input_dir),
        "--sink",
        target,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    )
    with mock.patch.object(cli, "time", sleep=write_next_file), pytest.raises(
        SimulatedCrash
    ):
        run("stream-distinct", *path_args, "--every", "1")
    assert landing.read_deduplicated(spark, target).count() == 2


@pytest.mark.parametrize(
    ("job", "table"),
    [("averages", "running_averages"), ("snapshot", "current_snapshot")],
)
def test_show_and_register_expose_latest_stream_rows(spark, run, tmp_path, job, table):
    source = tmp_path / "source"
    sink = str(tmp_path / "sink")
    path_args = (
        "--source",
        str(source),
        "--sink",
        sink,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    )
    for city, temperature in [("Alder", 1.0), ("Alder", 3.0), ("Birch", 2.0)]:
        make_row = reading if job == "snapshot" else functools.partial(message, 0)
        rows = [make_row(city, awkward.CLOCK, temperature=temperature)]
        input_table = "raw_weather" if job == "snapshot" else "weather_messages"
        make_input_df(spark, input_table, rows).write.mode("append").parquet(
            str(source)
        )
        run(f"stream-{job}", *path_args, *(CLOCK_ARGS if job == "snapshot" else ()))
        if temperature == 1.0:
            (registered,) = run("register", "--target", sink, "--table", table)
    shown_rows = run("show", "--target", sink, "--table", table)
    assert sorted(row["city"] for row in shown_rows) == ["Alder", "Birch"]
    assert values(spark.table(registered["table"]), "city") == ["Alder", "Birch"]


def test_options_are_passed_to_jdbc_sink(spark, run, source, tmp_path, database):
    path_args = ("--source", source, "--sink", database, "--checkpoint", str(tmp_path))
    # Dummy username: the database accepts any username and uses it as the schema name.
    run("stream-averages", *path_args, "--sink-option", "user=forecasters")
    sink_df = spark.read.jdbc(database, "forecasters.weather_realtime_agg").drop(
        "batch_id"
    )
    assert assert_matches_sql(sink_df, plain_sql()["stream_running_averages"], source)


@pytest.mark.parametrize("command", [["expire"], ["compact", "--table", "raw_weather"]])
def test_maintenance_rejects_non_warehouse_target(run, target, command):
    with pytest.raises(FileNotFoundError, match="not a warehouse"):
        run(*command, "--target", target)


def test_strict_ingest_loads_valid_batches_before_failing(run, source, target):
    with pytest.raises(QualityError, match="did not load"):
        run("ingest", "--source", source, "--target", target, "--strict")
    assert run("cities", "--source", target)


def test_accepts_relative_paths(run, source, target):
    path_args = (
        "--source",
        os.path.relpath(source),
        "--target",
        os.path.relpath(target),
    )
    assert len(run("build-models", *path_args, *CLOCK_ARGS)) == 6


def test_live_polling_requires_access_key(run, source, target, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        run(
            "fetch",
            "--source",
            source,
            "--target",
            target,
            "--provider",
            "https://host.invalid",
        )

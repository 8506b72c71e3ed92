"""Run the weather jobs, streams and queries."""

import argparse
import dataclasses
import functools
import json
import os
import sys
import time
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import quality, reports
from skyledger.plans import aggregates, fetch, ingest, models, upkeep
from skyledger.queries import named_queries
from skyledger.session import build_session
from skyledger.sources import tables
from skyledger.sources.catalog import Namespace
from skyledger.sources.inputs import (
    JDBC_PREFIX,
    ensure_min_partitions,
    read_archive,
    read_input,
)
from skyledger.sources.provider import LiveProvider, Provider, RecordedProvider
from skyledger.sources.warehouse import ConcurrentUpdate, Warehouse
from skyledger.streaming import (
    alerts,
    averages,
    landing,
    matching,
    producer,
    sessions,
    snapshot,
    sources,
)
from skyledger.streaming.replay import replay_in_order
from skyledger.streaming.run import MAX_OUT_OF_ORDER_DELAY, RowsOutOfOrder, Run, Stream
from skyledger.streaming.sinks import ChangeLog, FolderLog, JdbcLog

ACCESS_KEY_VARIABLE = "SKYLEDGER_ACCESS_KEY"
KAFKA_PREFIX = "kafka://"

Arguments = argparse.Namespace


def _instant(text: str) -> datetime:
    return times.utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_KWARGS = dict(
    type=_setting, action="append", default=[], metavar="KEY=VALUE"
)

_OPTIONS = {
    "--source": dict(
        required=True,
        help="a Parquet path or a warehouse; for batch jobs also table:NAME or a jdbc: URL, "
        "for message streams also kafka://SERVERS[/TOPIC]",
    ),
    "--source-option": dict(
        _KEY_VALUE_KWARGS, help="an option for Spark's reader; may be repeated"
    ),
    "--target": dict(required=True, help="the warehouse folder"),
    "--clock": dict(
        type=_instant, help="the time to run as, in ISO form (default: now)"
    ),
    "--run": dict(
        type=_instant, action="append", help="a scheduled run; may be repeated"
    ),
    "--date": dict(
        type=date.fromisoformat, action="append", help="a date; may be repeated"
    ),
    "--provider": dict(
        required=True, help="the provider's URL, or a source of recorded replies"
    ),
    "--retries": dict(
        type=int, default=fetch.MAX_RETRIES, help="per poll (default: %(default)s)"
    ),
    "--tasks": dict(
        type=int, help="tasks that call the provider (default: one per core)"
    ),
    "--threads": dict(
        type=int, default=8, help="calls that each task keeps open (default: 8)"
    ),
    "--delivery": dict(
        help="a name by which to merge these rows once (default: file by file)"
    ),
    "--from-staging": dict(
        action="store_true", help="build the daily table on the staging view"
    ),
    "--strict": dict(
        action="store_true", help="finish, but then fail if any data test did"
    ),
    "--retry-blocked": dict(
        action="store_true", help="check blocked batches anew, after a repair"
    ),
    "--years": dict(
        type=int, default=2, help="how long readings are kept (default: 2)"
    ),
    "--rows-per-file": dict(
        type=int, default=upkeep.ROWS_PER_FILE, help="(default: %(default)s)"
    ),
    "--table": dict(required=True, choices=sorted(tables.TABLES_BY_NAME)),
    "--namespace": dict(
        default=models.PREFIX,
        help="the catalog namespace; models add _staging and _mart (default: %(default)s)",
    ),
    "--city": dict(help="an exact city name (default: all)"),
    "--start": dict(
        type=date.fromisoformat, help="the first date (default: 30 days ago)"
    ),
    "--end": dict(type=date.fromisoformat, help="the last date (default: today)"),
    "--rain-term": dict(
        action="append", help="text that counts as rain; may be repeated"
    ),
    "--output": dict(
        help="instead of printing, write all rows to this new Parquet folder, "
        "or to a new table at this jdbc: URL, named by --sink-option dbtable=NAME"
    ),
    "--rows": dict(type=int, help="how many rows to print (default: 100)"),
    "--sink": dict(
        required=True, help="a folder, jdbc: for a change log or kafka:// for messages"
    ),
    "--checkpoint": dict(required=True, help="where the stream keeps its progress"),
    "--sink-option": dict(
        _KEY_VALUE_KWARGS, help="an option for a jdbc: sink; may be repeated"
    ),
    "--every": dict(
        type=_seconds, help="seconds between batches (default: catch up, then stop)"
    ),
    "--disorder": dict(
        type=_seconds, help="seconds that one shard may lag behind (default: 60)"
    ),
    "--archive": dict(required=True, help="the source of the daily archive"),
    "--polls": dict(
        required=True, help="the folder or warehouse in which replies land"
    ),
    "--busy-city": dict(action="append", help="a city to spread over more tasks"),
    "city": dict(help="an exact city name"),
    "name": dict(
        choices=sorted(named_queries()), metavar="name", help="see `list-queries`"
    ),
}
_OUTPUT_OPTIONS = ("--output", "--sink-option", "--rows")
_SOURCE_OPTIONS = ("--source", "--source-option")
_POLLING_OPTIONS = (
    *_SOURCE_OPTIONS,
    "--target",
    "--provider",
    "--run",
    "--clock",
    "--retries",
    "--tasks",
    "--threads",
)
_STREAMING_OPTIONS = (*_SOURCE_OPTIONS, "--sink", "--checkpoint", "--every")

# Defaults for options that are omitted or that a command does not accept.
_DEFAULTS = dict(
    output=None,
    rows=100,
    disorder=MAX_OUT_OF_ORDER_DELAY,
    busy_city=[],
    polls=None,
    in_order=False,
)

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], object], Sequence[str]]
] = {}


def _command(*options: str) -> Callable:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Callable) -> Callable:
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = handler, options
        return handler

    return register


def _in_order_of_arrival(
    start: Callable[[SparkSession, Arguments], Stream],
) -> Callable:
    """Make a streaming command read its file sources in arrival order.

    With `--every`, the query is restarted after each interval to pick up new files.
    """

    @functools.wraps(start)
    def handler(spark: SparkSession, args: Arguments) -> Stream:
        if args.source.startswith(KAFKA_PREFIX) and not args.polls:
            return start(spark, args)
        run_once_args = Arguments(**vars(args) | {"in_order": True, "every": None})
        while args.every:
            start(spark, run_once_args).awaitTermination()
            time.sleep(args.every.total_seconds())
        return start(spark, run_once_args)

    return handler


@_command(*_POLLING_OPTIONS)
def _fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Poll the source's locations and land the responses. Rerunning retries failed polls."""
    locations, (provider, runs) = _read_source(
        spark, args, "poll_locations"
    ), _get_provider_and_runs(spark, args)
    responses = fetch.fetch_payloads(
        locations, provider, runs, args.target, args.retries
    )
    return responses.groupBy("outcome").count()


@_command(*_POLLING_OPTIONS)
def _poll(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fetch and ingest in a single job, retrying failed polls at five-minute intervals."""
    locations, (provider, runs) = _read_source(
        spark, args, "poll_locations"
    ), _get_provider_and_runs(spark, args)
    retry_interval = (
        ingest.RETRY_INTERVAL if isinstance(provider, LiveProvider) else None
    )
    outcomes = fetch.poll_and_load(
        locations, provider, runs, args.target, args.retries, retry_interval
    )
    aggregates.refresh_stale_dates(spark, args.target, _now(args))
    return outcomes.groupBy("status").count()


@_command(*_SOURCE_OPTIONS, "--target", "--run", "--clock", "--strict")
def _ingest(spark: SparkSession, args: Arguments) -> ingest.LoadReport:
    """Load landed responses into the observation table and refresh the aggregates."""
    responses = ensure_min_partitions(_read_source(spark, args, "provider_responses"))
    return _check_load_report(
        ingest.ingest(responses, args.target, _now(args), args.run), args
    )


@_command(*_SOURCE_OPTIONS, "--target", "--clock", "--retry-blocked", "--strict")
def _backfill(spark: SparkSession, args: Arguments) -> ingest.LoadReport:
    """Load flat records into the observation table and refresh the aggregates."""
    records = _read_source(spark, args, "fetched_records")
    report = ingest.load_records(records, args.target, _now(args), args.retry_blocked)
    aggregates.refresh_stale_dates(spark, args.target, _now(args))
    return _check_load_report(report, args)


@_command(*_SOURCE_OPTIONS, "--target", "--clock")
def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert landed responses into the observation table and refresh the aggregates."""
    responses = ensure_min_partitions(_read_source(spark, args, "provider_responses"))
    changes = upkeep.upsert_readings(responses, args.target)
    aggregates.refresh_stale_dates(spark, args.target, _now(args))
    return changes.groupBy("action").count()


@_command(*_SOURCE_OPTIONS, "--target", "--clock")
def _import_observations(spark: SparkSession, args: Arguments) -> dict:
    """Append observations from an existing store unchanged and refresh the aggregates."""
    rows_inserted = ingest.append_observations(_read_source(spark, args), args.target)
    aggregates.refresh_stale_dates(spark, args.target, _now(args))
    return {"rows_inserted": rows_inserted}


@_command(*_SOURCE_OPTIONS, "--target")
def _import_archive(spark: SparkSession, args: Arguments) -> None:
    """Upsert an existing daily archive."""
    aggregates.import_archive(_read_source(spark, args, "weather_history"), args.target)


@_command(
    "--source", "--target", "--clock", "--from-staging", "--namespace", "--strict"
)
def _build_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the staging view, run its data quality tests and rebuild the daily table."""
    build_result = models.build_models(
        spark, args.source, args.target, args.clock, args.from_staging, args.namespace
    )
    if args.strict:
        quality.raise_on_failures(build_result.tests)
    return build_result.tests


@_command("--target", "--namespace")
def _publish_live(spark: SparkSession, args: Arguments) -> dict:
    """Publish the staging view and current conditions. Later loads keep both up to date."""
    return models.publish_live_tables(spark, args.target, prefix=args.namespace)


@_command(*_SOURCE_OPTIONS, "--target", "--namespace")
def _update_daily(spark: SparkSession, args: Arguments) -> dict:
    """Incrementally update the daily table with readings loaded since its last build."""
    written_df = models.update_daily_fact(
        _read_source(spark, args), args.target, prefix=args.namespace
    )
    return {"rows_written": written_df.count()}


@_command(*_SOURCE_OPTIONS, "--target", "--date", "--clock")
def _refresh_rollup(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the hourly rollup, either in full or for the given dates."""
    observations = _read_source(spark, args)
    aggregates.refresh_hourly_rollup(observations, args.target, _now(args), args.date)


@_command(*_SOURCE_OPTIONS, "--target", "--delivery")
def _merge_rollups(spark: SparkSession, args: Arguments) -> None:
    """Merge partial aggregates into the hourly rollup."""
    partial_rollups = _read_source(spark, args, "rollup_fragments")
    aggregates.merge_rollup_fragments(partial_rollups, args.target, args.delivery)


@_command(*_SOURCE_OPTIONS, "--target", "--clock")
def _refresh_archive(spark: SparkSession, args: Arguments) -> None:
    """Refresh the daily archive for every date that has readings."""
    aggregates.refresh_daily_archive(_read_source(spark, args), args.target, _now(args))


@_command("--target", "--clock")
def _deduplicate(spark: SparkSession, args: Arguments) -> upkeep.DeduplicationReport:
    """Rewrite the observation table without duplicate readings and refresh the aggregates."""
    report = upkeep.deduplicate_observations(spark, args.target)
    aggregates.refresh_stale_dates(spark, args.target, _now(args))
    return report


@_command("--target", "--years", "--clock")
def _expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply the retention policy to the observation table."""
    return upkeep.expire_observations(
        spark, args.target, _now(args), args.years
    ).orderBy("month")


@_command("--target", "--table", "--rows-per-file")
def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact partitions that have accumulated small files from repeated loads."""
    return upkeep.compact(
        spark, args.target, tables.TABLES_BY_NAME[args.table], args.rows_per_file
    )


@_command("--target", "--table")
def _unused_folders(spark: SparkSession, args: Arguments) -> list[str]:
    """List the directories that a table no longer references."""
    return Warehouse.existing(spark, args.target).unused_folders(
        tables.TABLES_BY_NAME[args.table]
    )


@_command("--target", "--table", "--namespace")
def _register(spark: SparkSession, args: Arguments) -> dict:
    """Register a warehouse table in the SQL catalog and keep it in sync with later changes."""
    warehouse = Warehouse.existing(spark, args.target)
    namespace = Namespace(spark, args.namespace, warehouse.root)
    return {
        "table": warehouse.register(
            tables.TABLES_BY_NAME[args.table], namespace, args.table
        )
    }


@_command("--target", "--table", *_OUTPUT_OPTIONS)
def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print or export a warehouse table."""
    table = tables.TABLES_BY_NAME[args.table]
    return Warehouse.existing(spark, args.target).read(table).drop(table.partition)


@_command(*_SOURCE_OPTIONS, "--city", "--clock", *_OUTPUT_OPTIONS)
def _current(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the latest reading for one city, or for each city observed in the last hour."""
    return reports.current_weather(_read_source(spark, args), _now(args), args.city)


@_command("city", *_SOURCE_OPTIONS, "--start", "--end", "--clock", *_OUTPUT_OPTIONS)
def _history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show daily temperature and humidity for a city."""
    observations = _read_source(spark, args)
    return reports.daily_history(
        observations, args.city, _now(args), args.start, args.end
    )


@_command(*_SOURCE_OPTIONS, "--city", "--rain-term", "--clock", *_OUTPUT_OPTIONS)
def _stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show statistics for the last 30 days."""
    observations = _read_source(spark, args)
    return reports.city_stats(
        observations, _now(args), args.city, args.rain_term or ["rain"]
    )


@_command(*_SOURCE_OPTIONS, *_OUTPUT_OPTIONS)
def _cities(spark: SparkSession, args: Arguments) -> DataFrame:
    """List all cities that have observations."""
    return reports.list_cities(_read_source(spark, args))


@_command("name", "--source", *_OUTPUT_OPTIONS)
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return named_queries()[args.name](spark, args.source)


@_command()
def _list_queries(spark: SparkSession, args: Arguments) -> list[dict]:
    """List the named queries and what each returns."""
    return [
        {"name": name, "returns": query.__doc__}
        for name, query in named_queries().items()
    ]


@_command(*_STREAMING_OPTIONS, "--sink-option")
def _stream_averages(spark: SparkSession, args: Arguments) -> Stream:
    """Write each city's running averages to a change log."""
    change_log = _build_change_log(args, "weather_realtime_agg")
    return averages.start_running_averages(
        _read_message_stream(spark, args), change_log, _build_run_config(args)
    )


@_command("--source", "--sink", "--sink-option", "--checkpoint", "--every", "--clock")
def _stream_snapshot(spark: SparkSession, args: Arguments) -> Stream:
    """Write each city's current conditions to a change log as observations are inserted."""
    change_log = _build_change_log(args, "weather_current")
    return snapshot.start_snapshot(
        spark, args.source, change_log, _build_run_config(args), lambda: _now(args)
    )


@_command("--source", "--sink", "--sink-option", "--checkpoint", "--every")
def _stream_readings(spark: SparkSession, args: Arguments) -> Stream:
    """Publish each inserted observation as a message."""
    topic = producer.FolderTopic(args.sink)
    if args.sink.startswith(KAFKA_PREFIX):
        topic = producer.KafkaTopic(
            *_parse_kafka_url(args.sink), dict(args.sink_option)
        )
    return producer.start_producer(spark, args.source, topic, _build_run_config(args))


@_command(*_STREAMING_OPTIONS, "--disorder")
@_in_order_of_arrival
def _stream_windows(spark: SparkSession, args: Arguments) -> Stream:
    """Upsert averages over ten-minute windows."""
    return averages.start_window_averages(
        _read_message_stream(spark, args), args.sink, _build_run_config(args)
    )


@_command(*_STREAMING_OPTIONS)
def _stream_landing(spark: SparkSession, args: Arguments) -> Stream:
    """Land valid messages and quarantine invalid ones."""
    return landing.start_landing(
        _read_message_stream(spark, args), args.sink, _build_run_config(args)
    )


@_command(*_STREAMING_OPTIONS, "--disorder", "--busy-city")
@_in_order_of_arrival
def _stream_distinct(spark: SparkSession, args: Arguments) -> Stream:
    """Deduplicate readings and append them to the sink."""
    return landing.start_deduplication(
        _read_message_stream(spark, args), args.sink, _build_run_config(args)
    )


@_command(*_STREAMING_OPTIONS)
def _stream_sessions(spark: SparkSession, args: Arguments) -> Stream:
    """Sessionize each city's feed activity and append the sessions to the sink."""
    return sessions.start_sessions(
        _read_message_stream(spark, args), args.sink, _build_run_config(args)
    )


@_command(*_STREAMING_OPTIONS)
@_in_order_of_arrival
def _stream_bands(spark: SparkSession, args: Arguments) -> Stream:
    """Log each change in a city's temperature band."""
    return alerts.start_category_changes(
        _read_message_stream(spark, args), args.sink, _build_run_config(args)
    )


@_command(*_STREAMING_OPTIONS, "--archive", "--busy-city")
def _stream_departures(spark: SparkSession, args: Arguments) -> Stream:
    """Append anomaly alerts for temperatures far from the monthly normal."""
    messages = _read_message_stream(spark, args)
    archive = read_archive(spark, args.archive)
    return alerts.start_anomaly_alerts(
        messages, archive, args.sink, _build_run_config(args)
    )


@_command(*_STREAMING_OPTIONS, "--polls", "--disorder", "--busy-city")
@_in_order_of_arrival
def _stream_matches(spark: SparkSession, args: Arguments) -> Stream:
    """Join polled readings to messages in the surrounding time interval."""
    polls = _read_file_stream(spark, args, args.polls, "provider_responses")
    return matching.start_matching(
        polls, _read_message_stream(spark, args), args.sink, _build_run_config(args)
    )


def parse(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs (default: as spark-submit says)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, **_DEFAULTS)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command and print its result as JSON, one line per row."""
    result = args.handler(spark, args)
    if isinstance(result, Stream):
        result = _await_stream(result)
    if isinstance(result, DataFrame) and args.output:
        _export(result, args)
    elif isinstance(result, DataFrame):
        _print_rows(result, args.rows)
    elif dataclasses.is_dataclass(result):
        print(json.dumps(dataclasses.asdict(result)))
    elif result is not None:
        for item in result if isinstance(result, list) else [result]:
            print(json.dumps(item))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `skyledger` CLI."""
    args = parse(argv)
    try:
        execute(build_session(args.master), args)
    except (FileNotFoundError, ValueError, ConcurrentUpdate, RowsOutOfOrder) as exc:
        sys.exit(f"skyledger: {exc}")


def _await_stream(query: Stream) -> list[dict]:
    """Wait for the query to terminate and return input row counts for its recent micro-batches."""
    query.awaitTermination()
    batches = query.recentProgress
    return [
        {"batch_id": batch.batchId, "rows_read": batch.numInputRows}
        for batch in batches
    ]


def _export(rows: DataFrame, args: Arguments) -> None:
    if args.output.startswith(JDBC_PREFIX):
        rows.write.format("jdbc").options(
            url=args.output, **dict(args.sink_option)
        ).save()
    else:
        rows.write.parquet(args.output)


def _print_rows(rows: DataFrame, limit: int) -> None:
    lines = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).take(
        limit + 1
    )
    for (line,) in lines[:limit]:
        print(line)
    if len(lines) > limit:
        print(f"Only the first {limit} rows are shown.", file=sys.stderr)


def _check_load_report(report: ingest.LoadReport, args: Arguments) -> ingest.LoadReport:
    if args.strict and (report.batches_blocked or report.batches_empty):
        raise quality.QualityError(f"Some batches did not load: {report}")
    return report


def _now(args: Arguments) -> datetime:
    return args.clock or datetime.now(UTC)


def _read_source(
    spark: SparkSession, args: Arguments, name: str = "raw_weather"
) -> DataFrame:
    return read_input(spark, args.source, name, **dict(args.source_option))


def _get_provider_and_runs(
    spark: SparkSession, args: Arguments
) -> tuple[Provider, list[datetime]]:
    """Return the live or recorded provider and the scheduled runs to fetch."""
    if not args.provider.startswith(("http://", "https://")):
        recorded_provider = RecordedProvider(
            read_input(spark, args.provider, "provider_responses")
        )
        return recorded_provider, args.run or recorded_provider.runs()
    if ACCESS_KEY_VARIABLE not in os.environ:
        sys.exit(f"Set {ACCESS_KEY_VARIABLE} to the provider's access key.")
    live_provider = LiveProvider(
        args.provider, os.environ[ACCESS_KEY_VARIABLE], args.tasks, args.threads
    )
    return live_provider, args.run or [
        _now(args).replace(minute=0, second=0, microsecond=0)
    ]


def _build_run_config(args: Arguments) -> Run:
    return Run(args.checkpoint, args.every, args.disorder, args.busy_city)


def _read_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the message stream from `kafka://<servers>[/<topic>]` or a directory."""
    if not args.source.startswith(KAFKA_PREFIX):
        return _read_file_stream(spark, args, args.source, "weather_messages")
    return sources.read_topic(
        spark, *_parse_kafka_url(args.source), **dict(args.source_option)
    )


def _parse_kafka_url(url: str) -> tuple[str, str]:
    servers, _, topic = url.removeprefix(KAFKA_PREFIX).partition("/")
    return servers, topic or sources.TOPIC


def _read_file_stream(
    spark: SparkSession, args: Arguments, source: str, name: str
) -> DataFrame:
    if args.in_order:
        return replay_in_order(
            spark, source, name, f"{args.checkpoint}/replay", min_batches=1
        )
    return sources.read_files(spark, source, name, **dict(args.source_option))


def _build_change_log(args: Arguments, table: str) -> ChangeLog:
    if args.sink.startswith(JDBC_PREFIX):
        return JdbcLog(args.sink, table, options=dict(args.sink_option))
    return FolderLog(args.sink)

import pytest

from skyledger.operators.quality import Between
from skyledger.plans import ingest
from skyledger.plans.ingest import LoadReport
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse, read_table
from tests.builders import (
    at,
    parse_date,
    make_input_df,
    reading,
    record,
    response,
    collect_sorted_tuples,
    values,
)
from tests.stops import stopped_at

CLOCK = at("2024-03-11 04:00")
GOOD, BLOCKED, EMPTY, LATER = (at(f"2024-03-11 0{hour}:00") for hour in range(4))


@pytest.fixture(scope="module")
def replies(spark):
    rows = [
        response(
            1,
            GOOD,
            reading("Alder", "2024-03-10 23:50", temperature=50.0, humidity=100),
        ),
        response(2, GOOD, reading(None), payload="<html>"),
        response(3, BLOCKED, reading("Alder", "2024-03-11 00:50")),
        response(4, BLOCKED, reading("Birch", "2024-03-11 00:50", temperature=50.25)),
        response(5, EMPTY, http_status=503),
        response(6, LATER, reading("Alder", "2024-03-11 02:50", country=None)),
        response(7, LATER, reading("Alder", "2024-03-11 02:50", temperature=20.0)),
        response(8, LATER, reading("Alder", "2024-03-11 02:50", country="XB")),
        response(9, BLOCKED, reading("Cedar", "2024-03-11 00:50", country=None)),
    ]
    return make_input_df(spark, "provider_responses", rows)


def assert_fully_loaded(spark, target):
    assert collect_sorted_tuples(
        read_table(spark, target, tables.OBSERVATIONS), "ingested_at", "country"
    ) == [
        (GOOD, "XA"),
        (LATER, "XA"),
        (LATER, "XB"),
    ]
    rejected = collect_sorted_tuples(
        read_table(spark, target, tables.REJECTED_RESPONSES), "response_id", "reason"
    )
    assert rejected == [(2, "bad_json"), (5, "http_error"), (6, "not_null:country")]
    hourly_df = read_table(spark, target, tables.HOURLY_ROLLUP)
    assert collect_sorted_tuples(
        hourly_df, "hour", "avg_temperature", "record_count"
    ) == [(2, 15.0, 2), (23, 50.0, 1)]
    assert collect_sorted_tuples(
        read_table(spark, target, tables.ARCHIVE), "date", "avg_temp"
    ) == [
        (parse_date("2024-03-10"), 50.0),
        (parse_date("2024-03-11"), 15.0),
    ]


def test_reports_blocked_and_empty_runs_and_loads_later_runs(spark, replies, target):
    assert ingest.ingest(replies, target, CLOCK) == LoadReport(
        rows_inserted=3,
        rows_quarantined=3,
        batches_passed=2,
        batches_blocked=1,
        batches_empty=1,
    )
    assert_fully_loaded(spark, target)
    validation_results = collect_sorted_tuples(
        read_table(spark, target, tables.RUN_VERDICTS), "run_at", "status", "checks"
    )
    assert [status for _, status, _ in validation_results] == [
        "passed",
        "blocked",
        "empty",
        "passed",
    ]
    assert [
        check.column_name for check in validation_results[1][2] if check.failures
    ] == ["temperature"]
    quarantine_df = read_table(spark, target, tables.REJECTED_RESPONSES)
    assert collect_sorted_tuples(quarantine_df, "reason", "payload")[0] == (
        "bad_json",
        "<html>",
    )


def test_ingest_is_idempotent_with_out_of_order_runs(spark, replies, target):
    assert ingest.ingest(replies, target, CLOCK, runs=[LATER]).rows_inserted == 2
    assert ingest.ingest(replies, target, at("2024-03-12")).rows_inserted == 1
    assert ingest.ingest(replies, target, at("2024-03-13")) == LoadReport()
    assert_fully_loaded(spark, target)
    # Rollup rows are not rewritten for dates unaffected by a later load.
    assert collect_sorted_tuples(
        read_table(spark, target, tables.HOURLY_ROLLUP), "date", "created_at"
    ) == [
        (parse_date("2024-03-10"), at("2024-03-12")),
        (parse_date("2024-03-11"), CLOCK),
    ]


@pytest.mark.parametrize(
    "method, call, loaded", [("append", 3, 0), ("publish", 1, 0), ("publish", 2, 3)]
)
def test_ingest_resumes_after_crash(spark, replies, target, method, call, loaded):
    with stopped_at(Warehouse, method, call):
        ingest.ingest(replies, target, CLOCK)
    assert read_table(spark, target, tables.OBSERVATIONS).count() == loaded
    assert read_table(spark, target, tables.HOURLY_ROLLUP).isEmpty()

    assert ingest.ingest(replies, target, CLOCK).rows_inserted == 3 - loaded
    assert_fully_loaded(spark, target)


def test_quality_rules_support_derived_columns(spark, replies, target):
    ingest.load_runs(replies, target, rules=[Between("temperature_f", 0, 100)])
    assert set(
        values(read_table(spark, target, tables.OBSERVATIONS), "ingested_at")
    ) == {LATER}


def test_corrected_batch_loads_once_and_only_with_retry_blocked(spark, target):
    def load(humidity, **load_options):
        records_df = make_input_df(
            spark, "fetched_records", [record(1, 1), record(2, 1, humidity=humidity)]
        )
        return ingest.load_records(
            records_df, target, CLOCK, **load_options
        ).rows_inserted

    assert [load(101), load(100)] == [1, 0]
    assert [load(100, retry_blocked=True) for _ in range(2)] == [1, 0]


def test_each_record_is_blocked_quarantined_or_stored_exactly_once(spark, target):
    rows = [
        record(
            1, 1, data_source=None, timestamp="2024-03-10T14:30:00+03:00", clouds=255
        ),
        record(1, 2, temperature=None),
        record(1, 3, sunset="soon"),
        record(1, 4, pressure=65_536),
        record(2, 1),
        record(2, 2, city=None, clouds=-1),
    ]
    records_df = make_input_df(spark, "fetched_records", rows)
    with stopped_at(Warehouse, "publish"):
        ingest.load_records(records_df, target, CLOCK)
    assert ingest.load_records(records_df, target, CLOCK) == LoadReport(
        rows_inserted=1, rows_quarantined=3, batches_passed=1, batches_blocked=1
    )
    assert ingest.load_records(records_df, target, CLOCK) == LoadReport()

    observations_df = read_table(spark, target, tables.OBSERVATIONS)
    assert collect_sorted_tuples(
        observations_df, "timestamp", "data_source", "ingested_at"
    ) == [(at("2024-03-10 11:30"), "openweathermap", CLOCK)]
    assert collect_sorted_tuples(
        read_table(spark, target, tables.REJECTED_RECORDS), "record_no", "reason"
    ) == [
        (2, "not_null:temperature"),
        (3, "valid_time:sunset"),
        (4, "between:pressure"),
    ]
    validation_df = read_table(spark, target, tables.BATCH_VALIDATION_RESULTS)
    assert collect_sorted_tuples(validation_df, "batch_id", "records", "status") == [
        (1, 4, "passed"),
        (2, 2, "blocked"),
    ]

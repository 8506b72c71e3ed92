from unittest import mock

import pytest

from skyledger.operators import payloads
from skyledger.plans import aggregates, ingest, upkeep
from skyledger.plans.horizon import Horizon
from skyledger.plans.upkeep import DeduplicationReport
from skyledger.sources.inputs import read_observations
from skyledger.sources.tables import ARCHIVE, HOURLY_ROLLUP, OBSERVATIONS
from skyledger.sources.warehouse import Warehouse, read_table
from tests.builders import (
    at,
    parse_date,
    make_input_df,
    make_observations_df,
    reading,
    response,
    collect_sorted_tuples,
    values,
)
from tests.stops import stopped_at


def store_rows(spark, target, *rows):
    ingest.append_observations(make_observations_df(spark, *rows), target)


def folders(spark, target, month):
    return Warehouse(spark, target).folders(OBSERVATIONS, {month})


def test_retention_drops_rewrites_or_skips_each_monthly_partition(spark, target):
    now = at("2026-02-28 12:30")
    expired_times = ["2024-01-31 23:00", "2024-02-28 12:30", "2024-02-29 06:00"]
    retained_times = ["2024-02-28 18:00", "2024-02-29 12:30:01", "2024-03-01 00:00"]
    store_rows(
        spark, target, *[reading("Alder", ts) for ts in expired_times + retained_times]
    )
    march_folders = folders(spark, target, 202403)

    with stopped_at(Warehouse, "publish"):
        upkeep.expire_observations(spark, target, now)
    assert collect_sorted_tuples(upkeep.expire_observations(spark, target, now)) == [
        (202401, 0, 1, None),
        (202402, 2, 2, at("2024-02-28 18:00")),
        (202403, 1, 0, at("2024-03-01")),
    ]
    february_folders = folders(spark, target, 202402)
    assert values(upkeep.expire_observations(spark, target, now), "rows_expired") == [
        0,
        0,
    ]
    assert values(read_table(spark, target, OBSERVATIONS), "timestamp") == list(
        map(at, retained_times)
    )
    assert [folders(spark, target, m) for m in (202401, 202402, 202403)] == [
        [],
        february_folders,
        march_folders,
    ]


def test_retention_preserves_aggregates_and_upsert_skips_expired_readings(
    spark, target
):
    now = at("2026-03-10 12:00")
    cutoff_day_times = ["2024-03-10 09:00", "2024-03-10 15:00"]
    stored_rows = [
        reading(when=ts) for ts in ["2024-01-05", *cutoff_day_times, "2024-03-11"]
    ]
    responses = [
        response(n, row["timestamp"], row) for n, row in enumerate(stored_rows)
    ]
    store_rows(spark, target, *stored_rows)
    upkeep.expire_observations(spark, target, now)
    upkeep.expire_observations(spark, target, now, years=5)

    store_rows(
        spark, target, reading(when="2024-01-05 07:00"), reading(when="2024-03-11")
    )
    assert aggregates.refresh_stale_dates(spark, target, now) == [
        parse_date("2024-03-11")
    ]
    observations_df = read_observations(spark, target)
    aggregates.refresh_hourly_rollup(observations_df, target, now)
    aggregates.refresh_hourly_rollup(
        observations_df, target, now, [parse_date("2024-03-10")]
    )
    aggregates.refresh_daily_archive(observations_df, target, at("2026-03-11"))
    assert upkeep.upsert_readings(
        make_input_df(spark, "provider_responses", responses), target
    ).isEmpty()

    assert collect_sorted_tuples(
        read_table(spark, target, HOURLY_ROLLUP), "date", "hour", "record_count"
    ) == [
        (parse_date("2024-01-05"), 0, 1),
        (parse_date("2024-03-10"), 9, 1),
        (parse_date("2024-03-10"), 15, 1),
        (parse_date("2024-03-11"), 0, 2),
    ]
    update_times = values(read_table(spark, target, ARCHIVE), "updated_at")
    assert update_times == [now, now, at("2026-03-11")]


@pytest.mark.parametrize(
    ("clock", "years", "last_date"),
    [
        ("2026-02-28", 2, "2024-02-29"),
        ("2028-02-29", 1, "2027-02-28"),
        ("2028-02-28", 4, "2024-02-28"),
        ("2026-12-31", 2, "2024-12-31"),
    ],
)
def test_retention_cutoff_handles_leap_days(clock, years, last_date):
    assert Horizon(at(clock), years).last_date() == parse_date(last_date)


def test_in_place_deduplication_keeps_latest_correction(spark, target):
    corrected_row = reading(temperature=1.0, ingested_at=at("2024-03-11"))
    store_rows(
        spark, target, reading(), reading(), corrected_row, reading(country="XB")
    )
    for expected in (DeduplicationReport(4, 2, 2), DeduplicationReport(2, 2, 0)):
        assert upkeep.deduplicate_observations(spark, target) == expected
    observations_df = read_table(spark, target, OBSERVATIONS)
    assert collect_sorted_tuples(observations_df, "country", "temperature") == [
        ("XA", 1.0),
        ("XB", 10.0),
    ]


def test_aggregates_refresh_after_import_and_deduplication(spark, target):
    now = at("2024-03-12")
    store_rows(spark, target, reading(), reading(), reading(when="2024-03-11"))
    assert len(aggregates.refresh_stale_dates(spark, target, now)) == 2
    upkeep.deduplicate_observations(spark, target)
    assert aggregates.refresh_stale_dates(spark, target, now) == [
        parse_date("2024-03-10")
    ]
    assert values(read_table(spark, target, HOURLY_ROLLUP), "record_count") == [1, 1]


def test_import_with_deduplication_preserves_existing_rows(spark, target):
    store_rows(spark, target, reading("Alder"))
    for _ in range(2):
        upkeep.deduplicate_observations(
            spark, target, make_observations_df(spark, reading("Birch"))
        )
    assert values(read_table(spark, target, OBSERVATIONS), "city") == ["Alder", "Birch"]


def test_upsert_applies_only_changes_and_is_idempotent(spark, target):
    unchanged_row = reading("Alder", "2024-02-10 10:00", data_source="another feed")
    store_rows(
        spark,
        target,
        unchanged_row,
        reading("Birch"),
        reading("Birch"),
        reading("Dogwood"),
    )
    february_folders = folders(spark, target, 202402)
    incoming_rows = [
        unchanged_row,
        reading("Birch", humidity=1),
        reading("Birch", humidity=2),
        reading("Cedar"),
        reading("Dogwood", humidity=101),
    ]
    responses = [
        response(n, "2024-03-10 12:00", row) for n, row in enumerate(incoming_rows)
    ]
    responses_df = make_input_df(spark, "provider_responses", responses)

    with stopped_at(Warehouse, "publish"):
        upkeep.upsert_readings(responses_df, target)
    changes_df = upkeep.upsert_readings(responses_df, target)
    assert collect_sorted_tuples(changes_df, "city", "action") == [
        ("Birch", "updated"),
        ("Cedar", "inserted"),
    ]
    assert upkeep.upsert_readings(responses_df, target).isEmpty()
    assert collect_sorted_tuples(
        read_table(spark, target, OBSERVATIONS), "city", "humidity", "data_source"
    ) == [
        ("Alder", 60, "another feed"),
        ("Birch", 2, "openweathermap"),
        ("Cedar", 60, "openweathermap"),
        ("Dogwood", 60, "openweathermap"),
    ]
    assert folders(spark, target, 202402) == february_folders


def test_upsert_decodes_runs_incrementally_and_late_run_preserves_corrections(
    spark, target
):
    responses = []
    decoded_ids = []
    original_decode = payloads.decode_responses
    for hour in (10, 12, 13, 11):
        responses.append(
            response(hour, f"2024-03-10 {hour}:00", reading(humidity=hour))
        )
        with mock.patch.object(
            payloads, "decode_responses", wraps=original_decode
        ) as spy:
            upkeep.upsert_readings(
                make_input_df(spark, "provider_responses", responses), target
            )
        decoded_ids.append(values(spy.call_args.args[0], "response_id"))
    assert decoded_ids == [[10], [12], [13], [11, 12, 13]]
    assert values(read_table(spark, target, OBSERVATIONS), "humidity") == [13]

    new_response_df = make_input_df(
        spark, "provider_responses", [response(99, "2024-03-10 13:00")]
    )
    assert values(upkeep.upsert_readings(new_response_df, target), "action") == [
        "updated"
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, target):
    store_rows(spark, target, reading("Alder", "2024-02-10"), reading("Alder"))
    store_rows(spark, target, reading("Alder"), reading("Birch"))
    rows_before = collect_sorted_tuples(read_table(spark, target, OBSERVATIONS))
    february_folders = folders(spark, target, 202402)
    partition_stats = collect_sorted_tuples(upkeep.compact(spark, target, OBSERVATIONS))
    assert partition_stats == [(202402, 1, 1, 1, 1), (202403, 3, 3, 2, 1)]
    assert folders(spark, target, 202402) == february_folders
    assert len(folders(spark, target, 202403)) == 1
    assert collect_sorted_tuples(read_table(spark, target, OBSERVATIONS)) == rows_before


def test_compaction_reaches_target_file_size_and_is_idempotent(spark, target):
    for load in range(5):
        rows = [
            reading("Hot", f"2024-0{month}-1{load}")
            for month in (2, 3)
            for _ in range(month)
        ]
        store_rows(spark, target, *rows, reading(when="2024-01-05"))
    rows_before = collect_sorted_tuples(read_table(spark, target, OBSERVATIONS))
    with stopped_at(Warehouse, "publish"):
        upkeep.compact(spark, target, OBSERVATIONS, rows_per_file=6)
    partition_stats_df = upkeep.compact(spark, target, OBSERVATIONS, rows_per_file=6)
    assert collect_sorted_tuples(partition_stats_df, "rows_after", "files_after") == [
        (5, 1),
        (10, 2),
        (15, 3),
    ]

    version = Warehouse(spark, target).version
    upkeep.compact(spark, target, OBSERVATIONS, rows_per_file=6)
    assert Warehouse(spark, target).version == version
    assert collect_sorted_tuples(read_table(spark, target, OBSERVATIONS)) == rows_before

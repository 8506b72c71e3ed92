"""Compute responses for a log of service requests in one batch.

A popular city is a hot key in both requests and readings, so the two are never joined row by row.
Readings are either pre-aggregated by day or unioned with the requests and scanned in time order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators import filters, reports
from skyledger.operators.newest import get_tie_break_columns
from skyledger.operators.scans import running_totals
from skyledger.operators.skew import (
    broadcast_if_small,
    bloom_prefilter,
    lookup_join,
    salted_join,
)
from skyledger.schemas import OBSERVATION
from skyledger.session import checkpoint, checkpoint_to_parquet

# Each history request fans out to about 30 rows, so tasks take far fewer input rows than usual.
HISTORY_REQUESTS_PER_TASK = 20_000
# Width of the time buckets that partition the scan over a city's readings and requests.
SCAN_BUCKET = timedelta(minutes=1)

# Merge function for each column of `reports.partial_aggregates`.
_PARTIAL_MERGE_FUNCTIONS = {
    "readings": F.sum,
    "temp_sum": F.sum,
    "min_temp": F.min,
    "max_temp": F.max,
    "rainy": F.sum,
}


def answer_current(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the latest ingested reading as of each single-city request.

    A first scan finds the matching timestamps, so few other readings need a full comparison.
    """
    lookups = _get_route_requests(requests, "current").where(F.col("city") != "")
    log_start, log_end = filters.get_time_bounds(requests, "requested_at")
    sort_columns = get_tie_break_columns(
        OBSERVATION, ["city"], ["timestamp", "ingested_at"], reports.CONDITION_FIELDS
    )
    ingested = observations.where(F.col("ingested_at") <= times.instant(log_end))
    request_events = lookups.select(
        "request_id", "city", F.col("requested_at").alias("at")
    )

    def get_max_as_of_request(readings: DataFrame, value: Column) -> DataFrame:
        # Collapse everything ingested before the first request into a single load.
        load_time = F.greatest("ingested_at", times.instant(log_start)).alias("at")
        load_events = readings.groupBy("city", load_time).agg(
            F.max(value).alias("reading")
        )
        return running_totals(
            request_events.unionByName(load_events, allowMissingColumns=True),
            keys=["city"],
            bucket=times.time_bucket("at", SCAN_BUCKET),
            order=["at", F.asc_nulls_first("request_id")],
            totals={"reading": F.max},
            wanted=F.col("request_id").isNotNull(),
        )

    latest_timestamps = get_max_as_of_request(ingested, F.col("timestamp")).select(
        "city", "reading_before"
    )
    candidates = bloom_prefilter(
        ingested,
        checkpoint_to_parquet(latest_timestamps.toDF("city", "timestamp"), "answers"),
    )
    latest_readings = get_max_as_of_request(candidates, F.struct(*sort_columns))
    fields = [f"reading_before.{name}" for name in reports.CONDITION_FIELDS]
    responses = latest_readings.select("request_id", "city", *fields)
    return responses.withColumnRenamed("timestamp", "observation_time")


def answer_history(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the daily aggregates for each history request's city and date range.

    Daily rows are collected into monthly arrays, and a request explodes only the months it
    overlaps. The cost therefore scales with the output size, even if a range spans empty years.
    """
    request_date = times.utc_date("requested_at")
    date_ranges = _get_route_requests(requests, "history").select(
        "request_id",
        "city",
        F.coalesce(
            "start_date", F.date_sub(request_date, filters.DEFAULT_RANGE.days)
        ).alias("start"),
        F.coalesce("end_date", request_date).alias("end"),
    )
    daily_history = reports.history_by_day(observations)
    output_columns = daily_history.drop("city").columns
    history_by_month = daily_history.groupBy(
        "city", F.trunc("date", "month").alias("month")
    ).agg(F.collect_list(F.struct(*output_columns)).alias("days"))
    start, end = F.col("start"), F.col("end")
    return (
        salted_join(
            date_ranges,
            history_by_month,
            ["city"],
            ["request_id"],
            HISTORY_REQUESTS_PER_TASK,
        )
        .where((F.col("month") <= end) & (F.last_day("month") >= start))
        .select("request_id", start, end, F.inline("days"))
        .where(F.col("date").between(start, end))
        .select("request_id", *output_columns)
    )


def answer_stats(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return trailing 30-day city statistics as of each statistics request.

    A window has 29 full days, shared by all requests on that date, and a partial day at each end.
    """
    stats_requests = _get_route_requests(requests, "stats").select(
        "request_id", "city", "requested_at"
    )
    log_start, log_end = filters.get_time_bounds(requests, "requested_at")
    readings = filters.between(observations, log_start - reports.STATS_WINDOW, log_end)
    partials = _aggregate_full_days(stats_requests, readings).unionByName(
        _aggregate_boundary_days(stats_requests, readings)
    )
    return partials.groupBy("request_id", "city").agg(
        F.sum("days").alias("days_analyzed"),
        weather.round2(F.sum("temp_sum") / F.sum("readings")).alias("avg_temperature"),
        F.min("coldest")["date"].alias("coldest_day"),
        F.min("warmest")["date"].alias("warmest_day"),
        F.sum("rainy").alias("rainy_days"),
    )


def _get_route_requests(requests: DataFrame, route: str) -> DataFrame:
    """Return the deduplicated requests for `route` that have a non-null city."""
    return requests.where(
        (F.col("route") == route) & F.col("city").isNotNull()
    ).distinct()


def _aggregate_full_days(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute partial aggregates for the dates fully inside each request's window."""
    requests = requests.select(
        "request_id", "city", times.utc_date("requested_at").alias("today")
    )
    full_dates = F.sequence(
        F.date_sub("today", reports.STATS_WINDOW.days - 1), F.date_sub("today", 1)
    )
    daily_partials = (
        requests.select("city", "today")
        .distinct()
        .withColumn("date", F.explode(full_dates))
        .join(reports.compute_daily_partials(readings), ["city", "date"])
    )
    totals = checkpoint(_merge_partials(daily_partials, "today"))
    return lookup_join(requests, totals, ["city", "today"], ["request_id"]).drop(
        "today"
    )


def _aggregate_boundary_days(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute partial aggregates for the first and last dates of each request's window.

    The last date is scanned forwards to the request time, and the first backwards to the window
    start. `step` is the time in microseconds, negated for the backward scan.
    """
    window_end = F.unix_micros("requested_at")
    window_start = window_end - times.micros(reports.STATS_WINDOW) + 1
    request_date = times.utc_date("requested_at")
    first_date = F.date_sub(request_date, reports.STATS_WINDOW.days)
    bounds = F.stack(
        F.lit(2),
        request_date,
        F.lit(1),
        window_end,
        first_date,
        F.lit(-1),
        -window_start,
    )
    request_bounds = requests.select(
        "request_id", "city", bounds.alias("date", "direction", "step")
    )
    scan_keys = ["city", "date", "direction"]
    step_partials = (
        readings.withColumn("date", times.utc_date("timestamp"))
        .join(
            broadcast_if_small(
                checkpoint(request_bounds.select(*scan_keys).distinct())
            ),
            ["city", "date"],
        )
        .groupBy(
            *scan_keys, (F.col("direction") * F.unix_micros("timestamp")).alias("step")
        )
        .agg(*reports.partial_aggregates())
    )
    cumulative_totals = running_totals(
        request_bounds.unionByName(step_partials, allowMissingColumns=True),
        keys=scan_keys,
        bucket=times.floor_div(F.col("step"), times.micros(SCAN_BUCKET)),
        order=["step", F.asc_nulls_first("request_id")],
        totals=_PARTIAL_MERGE_FUNCTIONS,
        wanted=F.col("request_id").isNotNull(),
    )
    non_empty_days = cumulative_totals.where(F.col("readings_before") > 0)
    partial_columns = [
        F.col(f"{name}_before").alias(name) for name in _PARTIAL_MERGE_FUNCTIONS
    ]
    return _merge_partials(
        non_empty_days.select("request_id", "city", "date", *partial_columns),
        "request_id",
    )


def _merge_partials(partials: DataFrame, key: str) -> DataFrame:
    coldest, warmest = reports.temperature_extremes()
    return partials.groupBy("city", key).agg(
        F.count("*").alias("days"),
        *[F.sum(name).alias(name) for name in ("readings", "temp_sum", "rainy")],
        coldest.alias("coldest"),
        warmest.alias("warmest"),
    )

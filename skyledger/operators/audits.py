"""Data quality audits of the feeds and the stored data."""

import unicodedata
from collections.abc import Sequence
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators import filters, payloads, quality, reports
from skyledger.operators.newest import distinct_days, top_n_per_key
from skyledger.operators.skew import bloom_prefilter
from skyledger.schemas import OBSERVATION, PLACE_KEY
from skyledger.session import checkpoint

COVERAGE_SPAN = timedelta(days=30)

# Imported feeds bypass the ingestion quality gate, so stored data is validated as well.
STORE_RULES = (
    quality.Between("temperature", *weather.TEMPERATURE_LIMITS),
    quality.Between("humidity", *weather.HUMIDITY_LIMITS),
    quality.Between("pressure", *weather.PRESSURE_LIMITS),
    quality.AcceptedValues("icon", weather.ICON_CODES),
)


def get_valid_locations(locations: DataFrame) -> DataFrame:
    """Return the locations to poll: the distinct, complete entries of the curated list."""
    return locations.select(*PLACE_KEY).dropna().distinct()


def run_audit(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarise each run's response outcomes, missed location count and quality gate status."""
    reason = F.col("reason")
    is_usable = payloads.is_usable()
    outcomes = (
        payloads.decode_responses(responses)
        .groupBy("run_at")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(reason == "transport_error").alias("transport_errors"),
            F.count_if(reason == "http_error").alias("http_errors"),
            F.count_if(~reason.isin("transport_error", "http_error")).alias(
                "bad_payloads"
            ),
            F.count_if(is_usable).alias("usable"),
            F.count_if(is_usable & quality.violates_any_rule()).alias("breaches"),
        )
    )
    valid_locations = get_valid_locations(locations)
    responded_counts = (
        responses.select("run_at", *PLACE_KEY)
        .distinct()
        .join(valid_locations, list(PLACE_KEY))
        .groupBy("run_at")
        .agg(F.count("*").alias("answered"))
    )
    missed_count = valid_locations.agg(F.count("*")).scalar() - F.coalesce(
        "answered", F.lit(0)
    )
    status = (
        F.when(F.col("usable") == 0, "empty")
        .when(F.col("breaches") > 0, "blocked")
        .otherwise("passed")
    )
    return outcomes.join(responded_counts, "run_at", "left").select(
        *outcomes.columns,
        missed_count.alias("missed_locations"),
        status.alias("status")
    )


def location_freshness(
    locations: DataFrame, observations: DataFrame, as_of: datetime
) -> DataFrame:
    """Report data freshness and hourly coverage for each listed or observed location."""
    as_of = times.utc(as_of)
    timestamp = F.col("timestamp")
    in_window = (timestamp > as_of - COVERAGE_SPAN) & (timestamp <= as_of)
    readings = observations.select(
        *PLACE_KEY,
        timestamp,
        F.when(in_window, times.hour_start(timestamp)).alias("hour")
    )
    listed_locations = locations.dropna(subset=PLACE_KEY).select(
        *PLACE_KEY, F.lit(True).alias("listed")
    )
    last_reading = F.max(timestamp)
    status = (
        F.when(last_reading.isNull(), "never")
        .when(last_reading > as_of - reports.FRESHNESS_WINDOW, "current")
        .when(last_reading >= filters.start_of_yesterday(as_of), "recent")
        .otherwise("stale")
    )
    return (
        readings.unionByName(listed_locations, allowMissingColumns=True)
        .groupBy(*PLACE_KEY)
        .agg(
            (F.count("listed") > 0).alias("listed"),
            last_reading.alias("last_reading"),
            status.alias("status"),
            F.count_distinct("hour").alias("hours_covered"),
        )
    )


def feed_quality(
    observations: DataFrame, rules: Sequence[quality.RowRule] = STORE_RULES
) -> DataFrame:
    """Count the stored `readings` and their `failures` per feed, UTC month and rule."""
    month = times.month_key(times.utc_date("timestamp")).alias("month")
    keyed_readings = observations.withColumn("slice", F.struct("data_source", month))
    return quality.build_quality_gate_report(keyed_readings, "slice", rules).select(
        "slice.*", "rule", "column_name", "failures", F.col("records").alias("readings")
    )


def reconcile_archive(archive: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare archived and observed mean temperatures for each city and date present in both.

    An archive refresh overwrites these rows, even when the new mean is based on only a few readings.
    """
    archived = distinct_days(archive, ["avg_temp"]).withColumnRenamed(
        "avg_temp", "archived_temp"
    )
    observed = observations.groupBy(
        "city", times.utc_date("timestamp").alias("date")
    ).agg(F.avg("temperature").alias("observed_temp"), F.count("*").alias("readings"))
    difference = F.col("observed_temp") - F.col("archived_temp")
    return archived.join(observed, ["city", "date"]).withColumn(
        "difference", difference
    )


def duplicate_readings(observations: DataFrame) -> DataFrame:
    """Return the (city, timestamp) keys that are stored more than once.

    `variants` is 1 if the same reading was simply reloaded, and higher if the rows conflict.
    Duplicates are detected on the two key columns first, so few other rows need a full comparison.
    """
    key_cols = ["city", "timestamp"]
    value_cols = [
        n
        for n in OBSERVATION.names
        if n not in (*key_cols, "data_source", "ingested_at")
    ]
    counts = observations.groupBy(*key_cols).agg(F.count("*").alias("row_count"))
    is_duplicate = F.col("row_count") > 1
    return (
        bloom_prefilter(
            observations.dropna(subset=key_cols),
            counts.where(is_duplicate).select(*key_cols),
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingested_at").alias("loads"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct(*value_cols).alias("variants"),
        )
        .where(is_duplicate)
    )


def ambiguous_city_names(observations: DataFrame) -> DataFrame:
    """Return locations whose names collide after trimming, lowercasing and Unicode normalisation.

    Per-city reports merge such locations across countries and split them across spellings.
    `preferred_city` is the spelling with the most readings in the same country.
    """
    location_counts = (
        observations.groupBy(*PLACE_KEY)
        .agg(F.count("*").alias("readings"))
        .withColumn("folded_name", normalise_name(F.col("city")))
    )
    name_window = Window.partitionBy("folded_name")
    spelling_window = Window.partitionBy("folded_name", "country").orderBy(
        F.desc("readings"), "city"
    )
    return (
        location_counts.withColumn("namesakes", F.count("*").over(name_window))
        .withColumn(
            "countries", F.size(F.collect_set("country").over(name_window)).cast("long")
        )
        .where(F.col("namesakes") > 1)
        .withColumn("preferred_city", F.first("city").over(spelling_window))
        .select(*PLACE_KEY, "folded_name", "readings", "countries", "preferred_city")
    )


def unknown_city_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return requested city names with no readings, as candidates for aliases or new locations.

    `suggested_city` is the stored spelling with the same normalised name and the most readings, or
    null if there is none.
    """
    city_counts = checkpoint(observations.groupBy("city").count())
    normalised_name = normalise_name(F.col("city")).alias("folded_name")
    spellings = city_counts.select(
        normalised_name, F.col("city").alias("suggested_city"), "count"
    )
    suggestions = top_n_per_key(
        spellings, ["folded_name"], [F.desc("count"), "suggested_city"], 1
    )
    request_stats = (
        requests.where(F.col("city") != "")
        .groupBy("city")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.max("requested_at").alias("last_requested"),
        )
    )
    return (
        request_stats.join(city_counts, "city", "left_anti")
        .select("*", normalised_name)
        .join(suggestions, "folded_name", "left")
        .select(*request_stats.columns, "suggested_city")
    )


def normalise_name(name: Column) -> Column:
    """Trim `name`, normalise it to Unicode NFC and lowercase it.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct
    names only.
    """

    @F.pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), "ignore"
        )

    return normalise_udf(F.trim(name))

"""Per-place time series analysis: gaps, rolling statistics, runs and outliers.

No window partition spans all of a place's readings. Windows run over either hourly aggregates,
bounded by the time range, or a single time bucket, which is shorter for places that are hot keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.functions.times import HOUR
from skyledger.operators.newest import distinct_readings
from skyledger.operators.scans import find_consecutive_runs
from skyledger.operators.skew import is_hot_key
from skyledger.schemas import PLACE_KEY, READING_KEY

SCAN_BUCKET = timedelta(days=7)
HOT_SCAN_BUCKET = timedelta(minutes=10)


def group_by_place_hour(observations: DataFrame) -> GroupedData:
    """Group readings by place and `hour`, the number of hours since the Unix epoch."""
    return observations.groupBy(
        *PLACE_KEY, times.time_bucket("timestamp", HOUR).alias("hour")
    )


def place_hour_window() -> WindowSpec:
    """Return a window partitioned by place and ordered by hour."""
    return Window.partitionBy(*PLACE_KEY).orderBy("hour")


def observation_gaps(
    observations: DataFrame, longer_than: timedelta = 2 * HOUR
) -> DataFrame:
    """Find pairs of consecutive readings per place that are more than `longer_than` apart."""
    # No such gap fits inside a bucket of that width, so its first and last readings suffice.
    buckets = observations.groupBy(
        *PLACE_KEY, times.time_bucket("timestamp", longer_than).alias("bucket")
    ).agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_reading"))
    previous = F.lag("last_reading").over(
        Window.partitionBy(*PLACE_KEY).orderBy("bucket")
    )
    hours_apart = times.time_bucket("gap_end", HOUR) - times.time_bucket(
        "gap_start", HOUR
    )
    return (
        buckets.select(*PLACE_KEY, previous.alias("gap_start"), "gap_end")
        .where(
            times.seconds_between("gap_start", "gap_end") > longer_than.total_seconds()
        )
        .withColumn("missing_hours", F.greatest(hours_apart - 1, F.lit(0)))
    )


def hourly_gap_fill(observations: DataFrame, max_missing: int = 6) -> DataFrame:
    """Compute hourly mean temperatures, linearly interpolating gaps up to `max_missing` hours."""
    plausible = observations.where(weather.is_plausible_temperature())
    hourly = group_by_place_hour(plausible).agg(F.avg("temperature").alias("mean"))
    hours_to_next = F.lead("hour").over(place_hour_window()) - F.col("hour")
    step, span = F.col("step"), F.col("span")
    return (
        hourly.withColumns(
            {
                "span": F.when(
                    hours_to_next <= max_missing + 1, hours_to_next
                ).otherwise(1),
                "rise": F.coalesce(
                    F.lead("mean").over(place_hour_window()) - F.col("mean"), F.lit(0)
                ),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            *PLACE_KEY,
            times.bucket_start(F.col("hour") + step, HOUR).alias("hour_start"),
            (F.col("mean") + F.col("rise") * step / span).alias("temperature"),
            (step > 0).alias("filled"),
        )
    )


def rolling_day_stats(observations: DataFrame) -> DataFrame:
    """Compute rolling 24-hour temperature stats and 3-hour pressure change per place and hour."""
    hourly = group_by_place_hour(observations).agg(
        F.count("*").alias("count"),
        F.sum("temperature").alias("total"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
        # A pressure of 0 is a sentinel for a missing sensor value.
        F.avg(F.nullif("pressure", F.lit(0))).alias("pressure"),
    )
    window_24h = place_hour_window().rangeBetween(-23, 0)
    pressure_3h_ago = F.max("pressure").over(place_hour_window().rangeBetween(-3, -3))
    return hourly.select(
        *PLACE_KEY,
        times.bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        F.sum("count").over(window_24h).alias("readings"),
        (F.sum("total").over(window_24h) / F.sum("count").over(window_24h)).alias(
            "avg_temp"
        ),
        F.min("low").over(window_24h).alias("min_temp"),
        F.max("high").over(window_24h).alias("max_temp"),
        (F.col("pressure") - pressure_3h_ago).alias("pressure_change"),
    )


def rain_episodes(observations: DataFrame, max_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Find runs of consecutive rainy readings per place, with readings at most `max_gap` apart."""
    readings = _partition_readings_by_bucket(
        observations, ["wind_speed", "weather_description"]
    )
    is_rainy = weather.describes_rain(F.col("weather_description"))
    runs = find_consecutive_runs(
        readings,
        PLACE_KEY,
        F.col("bucket"),
        state=is_rainy,
        wanted=F.col("state"),
        max_gap=max_gap,
        peaks=["wind_speed"],
    )
    return runs.drop("state").withColumnRenamed("wind_speed", "max_wind_speed")


def stuck_sensor_runs(observations: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least `min_readings` readings where a place's four measures are unchanged."""
    measures = ["temperature", "humidity", "pressure", "wind_speed"]
    runs = find_consecutive_runs(
        _partition_readings_by_bucket(observations, measures),
        PLACE_KEY,
        F.col("bucket"),
        state=F.struct(*measures),
        wanted=F.col("readings") >= min_readings,
    )
    return runs.select(
        *PLACE_KEY, "started_at", "ended_at", "readings", "state.temperature"
    )


def temperature_outliers(
    observations: DataFrame,
    min_readings: int = 8,
    factor: float = 5,
    min_mad: float = 2,
) -> DataFrame:
    """Find readings over `factor` median absolute deviations (MAD) from their place's daily median.

    The MAD is floored at `min_mad` degrees, so small fluctuations on stable days are not flagged.
    """
    day_window = Window.partitionBy(*PLACE_KEY, "date")
    count = F.col("count")
    deviation = F.abs(F.col("temperature") - F.col("median_temp"))
    day_range = F.max("temperature").over(day_window) - F.min("temperature").over(
        day_window
    )
    # Most days vary too little to contain an outlier, so skip computing their median.
    is_candidate = (F.sum(count).over(day_window) >= min_readings) & (
        day_range > factor * min_mad
    )

    def find_outliers(value_counts: DataFrame) -> DataFrame:
        return (
            value_counts.withColumn("worth_testing", is_candidate)
            .where("worth_testing")
            .withColumn(
                "median_temp", F.percentile("temperature", 0.5, count).over(day_window)
            )
            .withColumn("mad", F.percentile(deviation, 0.5, count).over(day_window))
            .where(deviation > factor * F.greatest("mad", F.lit(min_mad)))
        )

    # For hot keys, detect outliers on per-temperature counts, then join back to the readings.
    with_date = observations.withColumn("date", times.utc_date("timestamp"))
    is_skewed = is_hot_key(with_date, [*PLACE_KEY, "date"])
    join_keys = [*PLACE_KEY, "date", "temperature"]
    non_skewed = distinct_readings(with_date.where(~is_skewed), ["date", "temperature"])
    skewed = distinct_readings(with_date.where(is_skewed), ["date", "temperature"])
    return (
        find_outliers(non_skewed.withColumn("count", F.lit(1)))
        .unionByName(
            skewed.join(find_outliers(skewed.groupBy(*join_keys).count()), join_keys)
        )
        .select(*READING_KEY, "temperature", "median_temp", "mad")
    )


def _partition_readings_by_bucket(
    observations: DataFrame, columns: list[str]
) -> DataFrame:
    """Return deduplicated readings with a `bucket` column, partitioned and sorted for scanning."""
    bucketed = observations.withColumn("bucket", _scan_bucket(observations))
    return distinct_readings(
        bucketed, ["bucket", *columns], dealt_by=[*PLACE_KEY, "bucket"]
    )


def _scan_bucket(observations: DataFrame) -> Column:
    hot_key_bucket = times.time_bucket("timestamp", HOT_SCAN_BUCKET)
    default_bucket = times.time_bucket("timestamp", SCAN_BUCKET)
    return F.when(is_hot_key(observations, PLACE_KEY), hot_key_bucket).otherwise(
        default_bucket
    )

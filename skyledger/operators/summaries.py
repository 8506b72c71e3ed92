"""Exact and approximate dashboard summaries of the observation table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators.newest import top_n_per_key
from skyledger.schemas import PLACE_KEY

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8 percent.
SKETCH_BITS = 14


def local_day_summary(observations: DataFrame) -> DataFrame:
    """Summarise temperatures per place and local date, with separate day and night means."""
    is_daytime = weather.is_daytime(
        F.col("timestamp"), F.col("sunrise"), F.col("sunset")
    )
    temperature = F.col("temperature")
    local_date = times.local_date("timestamp", F.col("timezone"))
    return observations.groupBy(*PLACE_KEY, local_date.alias("local_date")).agg(
        F.count("*").alias("readings"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.avg(F.when(is_daytime, temperature)).alias("day_temp"),
        F.avg(F.when(~is_daytime, temperature)).alias("night_temp"),
    )


def monthly_summary(observations: DataFrame) -> DataFrame:
    """Compute monthly metrics per city, per country and overall. `level` identifies the grain."""
    day = times.utc_date("timestamp")
    # Encode observed dates as a bitmask so they roll up across levels without a distinct count.
    places = observations.groupBy(
        times.month_key(day).alias("month"), "country", "city"
    ).agg(
        F.count("*").alias("readings"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)).alias(
            "days"
        ),
        F.sum("temperature").alias("temp_sum"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.sum("humidity").alias("humidity_sum"),
    )
    grouping_sets = [["month", "country", "city"], ["month", "country"], ["month"]]
    metrics = {
        "readings": F.sum("readings"),
        "places": F.count("*"),
        "days_observed": F.bit_count(F.bit_or("days")).cast("long"),
        "avg_temp": F.sum("temp_sum") / F.sum("readings"),
        "min_temp": F.min("min_temp"),
        "max_temp": F.max("max_temp"),
        "avg_humidity": F.sum("humidity_sum") / F.sum("readings"),
    }
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        places.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            *[value.alias(name) for name, value in metrics.items()],
        )
        .select("month", "level", "country", "city", *metrics)
    )


def daily_city_ranking(observations: DataFrame, count: int = 3) -> DataFrame:
    """Rank the `count` warmest and coldest cities per country and UTC date."""
    daily = (
        observations.where(weather.is_plausible_temperature())
        .groupBy("country", times.utc_date("timestamp").alias("date"), "city")
        .agg(F.avg("temperature").alias("avg_temp"))
        .withColumn("side", F.explode(F.lit(["warmest", "coldest"])))
    )
    mean = F.col("avg_temp")
    sort_key = F.when(F.col("side") == "warmest", -mean).otherwise(mean)
    ranked = top_n_per_key(
        daily, ["country", "date", "side"], [sort_key, "city"], count
    )
    return ranked.select("country", "date", "side", "position", "city", "avg_temp")


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per place and compass sector."""
    sector = weather.compass_sector(F.col("wind_direction"))
    sectors = observations.groupBy(*PLACE_KEY, sector.alias("sector")).agg(
        F.count("*").alias("readings"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.max("wind_speed").alias("max_wind_speed"),
    )
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy(*PLACE_KEY))
    return sectors.select(
        *PLACE_KEY,
        "sector",
        "readings",
        share.alias("share"),
        "avg_wind_speed",
        "max_wind_speed",
    )


def temperature_percentiles(
    observations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per country and month."""
    month = times.month_key(times.utc_date("timestamp"))
    return observations.groupBy("country", month.alias("month")).agg(
        F.count("*").alias("readings"),
        *_approx_quantiles(
            F.col("temperature"), rank_error, p05=0.05, p50=0.5, p95=0.95
        ),
    )


def load_delay(observations: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute ingestion lag in seconds per source and load date: approximate p50/p99, exact max."""
    delay = times.seconds_between("timestamp", "ingested_at")
    load_date = times.utc_date("ingested_at")
    return observations.groupBy("data_source", load_date.alias("load_date")).agg(
        F.count("*").alias("readings"),
        *_approx_quantiles(delay, rank_error, p50_delay=0.5, p99_delay=0.99),
        F.max(delay).alias("max_delay"),
    )


def reporting_cities(observations: DataFrame) -> DataFrame:
    """Estimate the distinct count of reporting cities per date and over the trailing 30 days."""
    # Hash city names first, because the HLL sketch ignores empty strings.
    daily = observations.groupBy(times.utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("city"), SKETCH_BITS).alias("sketch"),
    )
    is_same_day = F.col("day") == F.col("date")
    return (
        daily.withColumn("date", F.explode(F.sequence("day", F.date_add("day", 29))))
        .groupBy("date")
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias("cities"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cities_30d"),
        )
        .where(F.col("readings").isNotNull())
    )


def _approx_quantiles(
    value: Column, rank_error: float, **probabilities: float
) -> list[Column]:
    """Return named quantile columns from one sketch. Each is a value that occurs in the group."""
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), int(1 / rank_error)
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]

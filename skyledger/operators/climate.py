"""Long-term climate statistics from the daily archive.

Only the latest revision of each day is used. That leaves at most one row per city and date, so
per-city windows and exact percentiles are bounded by the number of calendar days.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators.newest import distinct_days


def climate_normals(archive: DataFrame) -> DataFrame:
    """Compute climate normals per city and calendar month over all archived years."""
    daily = distinct_days(
        archive, ["avg_temp", "min_temp", "max_temp", "days_with_rain"]
    )
    deciles = F.percentile("avg_temp", [0.1, 0.9])
    return daily.groupBy("city", F.month("date").alias("month_of_year")).agg(
        F.count("*").alias("days"),
        F.size(F.collect_set(F.year("date"))).cast("long").alias("years"),
        F.avg("avg_temp").alias("normal_temp"),
        deciles[0].alias("p10_temp"),
        deciles[1].alias("p90_temp"),
        F.min("min_temp").alias("record_low"),
        F.max("max_temp").alias("record_high"),
        (F.count_if(F.col("days_with_rain") > 0) / F.count("*")).alias("rain_share"),
    )


def monthly_normals(archive: DataFrame, min_days: int = 20) -> DataFrame:
    """Return `normal_temp` for each city and `month_of_year` with at least `min_days` of data."""
    return (
        distinct_days(archive, ["avg_temp"])
        .groupBy("city", F.month("date").alias("month_of_year"))
        .agg(F.avg("avg_temp").alias("normal_temp"), F.count("*").alias("days"))
        .where(F.col("days") >= min_days)
        .drop("days")
    )


def temperature_anomalies(observations: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute each daily mean's deviation from its monthly normal, or null if there is none."""
    daily = (
        observations.where(weather.is_plausible_temperature())
        .groupBy("city", times.utc_date("timestamp").alias("date"))
        .agg(F.avg("temperature").alias("avg_temp"))
        .withColumn("month_of_year", F.month("date"))
    )
    return (
        daily.join(monthly_normals(archive), ["city", "month_of_year"], "left")
        .withColumn("anomaly", F.col("avg_temp") - F.col("normal_temp"))
        .drop("month_of_year")
    )


def record_days(archive: DataFrame, min_prior_days: int = 28) -> DataFrame:
    """Return the days that broke their city's record high or low for that calendar month."""
    prior_window = (
        Window.partitionBy("city", F.month("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = distinct_days(archive, ["min_temp", "max_temp"]).withColumns(
        {
            "predecessors": F.count("*").over(prior_window),
            "high": F.max("max_temp").over(prior_window),
            "low": F.min("min_temp").over(prior_window),
        }
    )
    stacked = F.stack(
        F.lit(2), F.lit("high"), "max_temp", "high", F.lit("low"), "min_temp", "low"
    )
    temp = F.col("temperature")
    record = F.col("previous_record")
    return (
        daily.where(F.col("predecessors") >= min_prior_days)
        .select("city", "date", stacked.alias("kind", "temperature", "previous_record"))
        .where(F.when(F.col("kind") == "high", temp > record).otherwise(temp < record))
    )


def temperature_spells(archive: DataFrame, min_days: int = 3) -> DataFrame:
    """Find cold spells and heat waves: runs of consecutive "Freezing" or "Hot" days."""
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy("city", "category").orderBy("date")
    )
    extreme = F.when(F.col("category") == "Hot", F.max("max_temp")).otherwise(
        F.min("min_temp")
    )
    return (
        distinct_days(archive, ["avg_temp", "min_temp", "max_temp"])
        .withColumn("category", weather.temperature_category(F.col("avg_temp")))
        .where(F.col("category").isin("Freezing", "Hot"))
        .withColumn("spell", F.date_sub("date", row_number))
        .groupBy("city", "category", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            extreme.alias("extreme_temp"),
        )
        .where(F.col("days") >= min_days)
        .select("city", "start_date", "end_date", "category", "days", "extreme_temp")
    )


def degree_days(archive: DataFrame, base_temp: float = 18) -> DataFrame:
    """Compute heating and cooling degree days per city and month, relative to `base_temp`.

    Missing dates contribute nothing, so only compare months with equal `days`.
    """
    temp_diff = F.col("avg_temp") - base_temp
    daily = distinct_days(archive, ["avg_temp"])
    return daily.groupBy("city", times.month_key("date").alias("month")).agg(
        F.count("*").alias("days"),
        F.sum(F.greatest(-temp_diff, F.lit(0))).alias("heating_degree_days"),
        F.sum(F.greatest(temp_diff, F.lit(0))).alias("cooling_degree_days"),
    )


def smoothed_temperature(archive: DataFrame, weight: float = 0.1) -> DataFrame:
    """Exponentially smooth each city's daily mean temperature with smoothing factor `weight`.

    The series starts at the city's first mean and skips missing dates. With decay d = 1 - weight,
    the recurrence unrolls to d^n times a running sum of the terms x_k / d^k, which a window
    computes in one pass. The sum restarts in blocks short enough that 1 / d^k cannot overflow, and
    long enough that a block's contribution is negligible by the end of the next block.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    block_days = math.ceil(-60 / math.log10(decay))
    city_window = Window.partitionBy("city").orderBy("date")
    block_window = Window.partitionBy("city", "block").orderBy("date")
    index = F.row_number().over(city_window) - 1
    step = F.col("step")
    # Smooth the deviations from the first value so that a constant series stays exactly constant.
    term = weight * (F.col("avg_temp") - F.col("first")) / F.pow(decay, step)
    block_end = F.when(step == block_days - 1, F.col("own"))
    carry = F.last(block_end, True).over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    decayed_carry = F.coalesce(carry * F.pow(decay, step + 1), F.lit(0))
    return (
        distinct_days(archive, ["avg_temp"])
        .withColumns(
            {
                "first": F.first("avg_temp").over(city_window),
                "block": F.floor(index / block_days),
                "step": index % block_days,
            }
        )
        .withColumn("own", F.pow(decay, step) * F.sum(term).over(block_window))
        .withColumn("smoothed_temp", F.col("first") + F.col("own") + decayed_carry)
        .select("city", "date", "avg_temp", "smoothed_temp")
    )

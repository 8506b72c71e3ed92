"""Short-range forecasts, trained on data before a cutoff and backtested from the cutoff onwards.

Each model is pooled over all places and uses only a place's own history as features, so it also
applies to places not seen in training.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators import filters
from skyledger.operators.newest import distinct_days
from skyledger.operators.regression import fit_least_squares, annual_harmonics
from skyledger.operators.series import group_by_place_hour, place_hour_window
from skyledger.schemas import PLACE_KEY
from skyledger.session import checkpoint

# An annual cycle fitted on fewer days than this does not extrapolate reliably.
MIN_CYCLE_DAYS = 300
STANDARD_PRESSURE = 1013.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def of(cls, model, feature_cols: Iterable[str]) -> "LinearModel":
        """Extract a fitted MLlib model's coefficients, so prediction is a column expression."""
        return cls(
            model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
        )

    def value(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, F.lit(self.intercept))


# Fallback when no model can be trained: the previous hour's state persists with 90% probability.
_RAIN_PERSISTENCE_MODEL = LinearModel(-math.log(9), {"last_rainy": 2 * math.log(9)})


def forecast_daily_temperature(archive: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the temperature for each day from `cutoff` onwards whose previous day is archived.

    A linear model predicts the day-over-day change. Its features capture momentum from the last
    change and reversion to the rolling means and the city's annual cycle.
    """
    daily = checkpoint(distinct_days(archive, ["avg_temp"]))
    before_cutoff = F.col("date") < cutoff
    harmonics = annual_harmonics()
    cycles = fit_least_squares(
        daily.where(before_cutoff), ["city"], F.col("avg_temp"), harmonics
    )
    seasonal = F.col("intercept") + sum(
        F.col(name) * term for name, term in harmonics.items()
    )

    city_window = Window.partitionBy("city").orderBy("day")
    prev_temp = F.lag("avg_temp").over(city_window)
    features = {
        "last_change": prev_temp
        - F.max("avg_temp").over(city_window.rangeBetween(-2, -2)),
        "to_week_mean": F.avg("avg_temp").over(city_window.rangeBetween(-7, -1))
        - prev_temp,
        "to_month_mean": F.avg("avg_temp").over(city_window.rangeBetween(-30, -1))
        - prev_temp,
    }
    features["to_season"] = F.coalesce(seasonal - prev_temp, features["to_month_mean"])
    examples = checkpoint(
        daily.join(cycles.where(F.col("count") >= MIN_CYCLE_DAYS), "city", "left")
        .withColumn("day", F.unix_date("date"))
        .select(
            "city",
            "date",
            F.col("avg_temp").alias("actual_temp"),
            prev_temp.alias("previous_temp"),
            (F.col("day") - F.lag("day").over(city_window) == 1).alias("follows"),
            *[
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in features.items()
            ],
        )
        .where("follows")
    )

    change = F.col("actual_temp") - F.col("previous_temp")
    training = examples.where(before_cutoff).select(
        change.alias("label"), _assemble_features(features)
    )
    forecast = F.col("previous_temp")
    if _has_distinct_labels(training):
        model = LinearRegression(
            fitIntercept=False, regParam=1e-4, solver="normal"
        ).fit(training)
        forecast += LinearModel.of(model, features).value()
    return examples.where(~before_cutoff).select(
        "city", "date", "actual_temp", "previous_temp", forecast.alias("predicted_temp")
    )


def predict_rain_next_hour(
    observations: DataFrame, cutoff: datetime, model: LinearModel | None = None
) -> DataFrame:
    """Predict rain probability for each place-hour from `cutoff` that follows an observed hour.

    If `model` is omitted, one is trained on the readings before the cutoff.
    """
    start = times.instant(cutoff)
    model = model or fit_rain_model(observations.where(F.col("timestamp") < start))
    examples = _build_rain_examples(
        filters.between(observations, cutoff - 2 * times.HOUR)
    )
    return examples.where(F.col("hour_start") >= start).select(
        *PLACE_KEY,
        "hour_start",
        "rained",
        (1 / (1 + F.exp(-model.value()))).alias("probability"),
    )


def fit_rain_model(observations: DataFrame) -> LinearModel:
    """Fit the log odds of rain on the previous hour's rain, humidity, cloud, pressure and frost.

    Features are quantised, so identical examples collapse into one weighted row. The table is
    scanned once, and the logistic regression iterates over counts whose number of rows is bounded
    regardless of the input size.
    """
    examples = _build_rain_examples(observations).drop(*PLACE_KEY, "hour_start")
    feature_cols = examples.drop("rained").columns
    training = checkpoint(examples.groupBy(*examples.columns).count()).select(
        F.col("rained").cast("double").alias("label"),
        _assemble_features(feature_cols),
        "count",
    )
    if not _has_distinct_labels(training):
        return _RAIN_PERSISTENCE_MODEL
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=25, tol=1e-3
    ).fit(training)
    return LinearModel.of(model, feature_cols)


def _build_rain_examples(observations: DataFrame) -> DataFrame:
    """Build the `rained` label and lag features for each place-hour following an observed hour."""
    rainy = weather.describes_rain(F.col("weather_description")).cast("int")
    pressure = F.nvl(F.avg(F.nullif("pressure", F.lit(0))), F.lit(STANDARD_PRESSURE))
    hourly = group_by_place_hour(observations.withColumn("rainy", rainy)).agg(
        F.max("rainy").alias("rainy"),
        # Append the flag to the timestamp as its lowest bit, so max yields the last reading's flag.
        F.pmod(F.max(F.unix_micros("timestamp") * 2 + F.col("rainy")), 2).alias(
            "ended_rainy"
        ),
        _quantise(F.avg("humidity"), 10, *weather.HUMIDITY_LIMITS).alias("humidity"),
        _quantise(F.avg("clouds"), 10, 0, 100).alias("clouds"),
        _quantise(pressure, 10, 950, 1050).alias("pressure"),
        _quantise(F.avg((F.col("temperature") < 0).cast("int")), 1, 0, 1).alias(
            "frost"
        ),
        _quantise(F.log(F.count("*")), 1, 0, 8).alias("busyness"),
    )

    def lag(name: str, offset: int = 1) -> Column:
        return F.lag(name, offset).over(place_hour_window())

    def is_consecutive(offset: int) -> Column:
        return F.col("hour") - lag("hour", offset) == offset

    cloud_change = F.when(
        is_consecutive(2), lag("clouds") - lag("clouds", 2)
    ).otherwise(0)
    examples = hourly.select(
        *PLACE_KEY,
        times.bucket_start(F.col("hour"), times.HOUR).alias("hour_start"),
        (F.col("rainy") == 1).alias("rained"),
        *[
            lag(name).alias(f"last_{name}")
            for name in hourly.drop(*PLACE_KEY, "hour").columns
        ],
        cloud_change.alias("clouding"),
        is_consecutive(1).alias("follows"),
    )
    return examples.where("follows").drop("follows")


def _quantise(value: Column, step: int, low: int, high: int) -> Column:
    return F.rint(F.greatest(F.lit(low), F.least(value, F.lit(high))) / step) * step


def _assemble_features(feature_cols: Iterable[str]) -> Column:
    return array_to_vector(F.array(*feature_cols)).alias("features")


def _has_distinct_labels(training: DataFrame) -> bool:
    return bool(training.agg(F.min("label") < F.max("label")).first()[0])

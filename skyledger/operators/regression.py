"""Per-group least-squares regression from a single covariance aggregation.

A group's rows are never collected. Its covariance matrix is aggregated across tasks, and column
expressions then solve the resulting small linear system for all groups at once.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.operators.newest import distinct_days

TREND_ORIGIN = date(2022, 1, 1)
DAYS_PER_YEAR = 365.25


def matrix_entry_name(row: int, column: int) -> str:
    """Return the column name for an entry of a symmetric matrix."""
    return f"m_{min(row, column)}_{max(row, column)}"


def moments(values: Sequence[Column]) -> list[Column]:
    """Build aggregates for each value's mean (`mean_<i>`) and each covariance matrix entry."""
    means = [F.avg(value).alias(f"mean_{i}") for i, value in enumerate(values)]
    pairs = combinations_with_replacement(range(len(values)), 2)
    return means + [
        F.covar_pop(values[i], values[j]).alias(matrix_entry_name(i, j))
        for i, j in pairs
    ]


def sweep(matrices: DataFrame, size: int, pivot: int) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) at `pivot` to each row's symmetric matrix.

    The entries between swept variables and an unswept variable are the coefficients of its
    regression on them, and its diagonal entry is the residual variance. Sweeping every variable
    gives the negated inverse.
    """

    def build_entry_sql(i: int, j: int) -> str:
        divisor = f"nullif({matrix_entry_name(pivot, pivot)}, 0)"
        if i == j == pivot:
            return f"-1 / {divisor}"
        if pivot in (i, j):
            return f"{matrix_entry_name(i, j)} / {divisor}"
        return f"{matrix_entry_name(i, j)} - {matrix_entry_name(i, pivot)} * {matrix_entry_name(pivot, j)} / {divisor}"

    pairs = combinations_with_replacement(range(size), 2)
    return matrices.withColumns(
        {matrix_entry_name(i, j): F.expr(build_entry_sql(i, j)) for i, j in pairs}
    )


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Regress `target` on `features` with an intercept, separately for each key.

    Returns the keys, `count`, `intercept`, a coefficient under each feature's name and `rmse`.
    The intercept, coefficients and `rmse` are null when the fit has no unique solution.
    """
    num_features = len(features)
    fits = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("count"), *moments([*features.values(), target]))
        .withColumns(
            {
                f"variance_{i}": F.col(matrix_entry_name(i, i))
                for i in range(num_features)
            }
        )
    )
    for i in range(num_features):
        # A feature that is constant or collinear with earlier ones leaves only rounding error.
        residual_var = F.col(matrix_entry_name(i, i))
        tolerance = F.expr(f"1e-11 * variance_{i} + 1e-24 * mean_{i} * mean_{i}")
        fits = sweep(
            fits.withColumn(
                matrix_entry_name(i, i), F.when(residual_var > tolerance, residual_var)
            ),
            num_features + 1,
            i,
        )

    slopes = [F.col(matrix_entry_name(i, num_features)) for i in range(num_features)]
    mean_contribution = sum(
        slope * F.col(f"mean_{i}") for i, slope in enumerate(slopes)
    )
    return fits.select(
        *keys,
        "count",
        (F.col(f"mean_{num_features}") - mean_contribution).alias("intercept"),
        *[slope.alias(name) for name, slope in zip(features, slopes)],
        F.sqrt(F.abs(matrix_entry_name(num_features, num_features))).alias("rmse"),
    )


def fit_feels_like_model(observations: DataFrame, min_readings: int = 30) -> DataFrame:
    """Regress `feels_like` on temperature, humidity and wind speed for each country."""
    features = {
        "temperature_coef": F.col("temperature"),
        "humidity_coef": F.col("humidity"),
        "wind_coef": F.col("wind_speed"),
    }
    plausible_readings = observations.where(weather.is_plausible_reading())
    fits = fit_least_squares(
        plausible_readings, ["country"], F.col("feels_like"), features
    )
    return fits.where(F.col("count") >= min_readings).withColumnRenamed(
        "count", "readings"
    )


def years_since_origin() -> Column:
    """Convert `date` to fractional years since `TREND_ORIGIN`."""
    return F.datediff("date", F.lit(TREND_ORIGIN)) / DAYS_PER_YEAR


def annual_harmonics() -> dict[str, Column]:
    """Return the cosine and sine terms for annual seasonality, keyed by coefficient name."""
    angle = 2 * math.pi * years_since_origin()
    return {"cos_coef": F.cos(angle), "sin_coef": F.sin(angle)}


def fit_seasonal_trends(archive: DataFrame, min_days: int = 300) -> DataFrame:
    """Fit a linear trend plus annual seasonality to each city's daily mean temperature."""
    features = {"trend_per_year": years_since_origin(), **annual_harmonics()}
    fits = fit_least_squares(
        distinct_days(archive, ["avg_temp"]), ["city"], F.col("avg_temp"), features
    )
    return fits.where(F.col("count") >= min_days).withColumnRenamed("count", "days")

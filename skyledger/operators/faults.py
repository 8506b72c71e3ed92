"""Detect sensor faults by scoring readings as multivariate outliers."""

from functools import reduce
from itertools import combinations_with_replacement
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.columns import with_pushdown_barrier
from skyledger.operators.regression import matrix_entry_name, moments, sweep
from skyledger.operators.skew import lookup_join
from skyledger.schemas import PLACE_KEY, READING_KEY
from skyledger.session import checkpoint

# Prior mean and standard deviation of each measure, used until a place has its own readings.
MEASURE_PRIORS = {
    "temperature": (10, 6),
    "feels_like": (10, 6),
    "humidity": (70, 15),
    "pressure": (1013, 8),
    "wind_speed": (4, 3),
}
MEASURES = tuple(MEASURE_PRIORS)
# Weight of the prior variances, as an equivalent number of readings.
PRIOR_WEIGHT = 3

# A value outside its range is a fault even if it is consistent with the other measures.
VALID_RANGES = {
    "temperature": weather.TEMPERATURE_LIMITS,
    "humidity": weather.HUMIDITY_LIMITS,
    "pressure": weather.PRESSURE_LIMITS,
}

FAULT_SCORE_THRESHOLD = 6.0


def compute_fault_scores(
    observations: DataFrame,
    models: DataFrame | None = None,
    threshold: float = FAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Score each reading against its place's model, fitted on `observations` by default.

    `fault_score` is the Mahalanobis distance, about 2 for a typical reading. `likely_fault` is true
    if the score exceeds `threshold` or a measure is out of range. `suspect_measure` is the
    out-of-range measure, or else the one with the largest standardised residual given the other
    four. `expected_value` is its conditional mean given those four.
    """
    if models is None:
        models = fit_fault_models(observations, threshold)
    return _score_readings(observations, models).select(
        *READING_KEY,
        "ingested_at",
        *MEASURES,
        "fault_score",
        ((F.col("fault_score") > threshold) | F.col("worst.impossible")).alias(
            "likely_fault"
        ),
        "worst.suspect_measure",
        "worst.expected_value",
    )


def fit_fault_models(
    observations: DataFrame, threshold: float = FAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Fit the mean and inverse covariance of the five measures for each place.

    Excludes out-of-range readings and those that score above `threshold` in an initial fit.
    Otherwise the model would learn to treat a recurring fault as normal.
    """
    in_range = ~reduce(or_, map(_is_out_of_range, VALID_RANGES))
    initial_models = _fit(observations, in_range)
    return _fit(
        _score_readings(observations, initial_models),
        in_range & (F.col("fault_score") <= threshold),
    )


def _is_out_of_range(measure: str) -> Column:
    return (
        ~F.col(measure).between(*VALID_RANGES[measure])
        if measure in VALID_RANGES
        else F.lit(False)
    )


def _fit(observations: DataFrame, is_valid: Column) -> DataFrame:
    size = len(MEASURES)
    models = (
        observations.where(is_valid)
        .groupBy(*PLACE_KEY)
        .agg(F.count("*").alias("n"), *moments([F.col(name) for name in MEASURES]))
    )

    # Shrinking towards the prior keeps the matrix invertible for stuck sensors and small samples.
    def shrink_covariance(i: int, j: int) -> Column:
        prior = MEASURE_PRIORS[MEASURES[i]][1] ** 2 if i == j else 0
        return F.expr(
            f"(n * {matrix_entry_name(i, j)} + {PRIOR_WEIGHT * prior}) / (n + {PRIOR_WEIGHT})"
        )

    pairs = list(combinations_with_replacement(range(size), 2))
    models = models.withColumns(
        {matrix_entry_name(i, j): shrink_covariance(i, j) for i, j in pairs}
    )
    for pivot in range(size):
        models = sweep(models, size, pivot)
    return checkpoint(
        models.withColumns(
            {matrix_entry_name(i, j): -F.col(matrix_entry_name(i, j)) for i, j in pairs}
        )
    )


def _score_readings(observations: DataFrame, models: DataFrame) -> DataFrame:
    """Add `fault_score` and `worst`. Places without a model fall back to the priors."""
    indices = range(len(MEASURES))
    defaults = {matrix_entry_name(i, j): 0.0 for i in indices for j in indices}
    for i, (mean, stddev) in enumerate(MEASURE_PRIORS.values()):
        defaults |= {f"mean_{i}": float(mean), matrix_entry_name(i, i): stddev**-2}

    # `pull_i` is the residual of measure i given the other measures, multiplied by its precision.
    deviations = {
        f"off_{i}": F.expr(f"{name} - mean_{i}") for i, name in enumerate(MEASURES)
    }
    weighted_residuals = {
        f"pull_{i}": F.expr(
            " + ".join(f"{matrix_entry_name(i, j)} * off_{j}" for j in indices)
        )
        for i in indices
    }
    distance = F.sqrt(F.abs(F.expr(" + ".join(f"off_{i} * pull_{i}" for i in indices))))
    candidates = [
        F.struct(
            _is_out_of_range(name).alias("impossible"),
            F.expr(f"abs(pull_{i}) / sqrt({matrix_entry_name(i, i)})").alias(
                "surprise"
            ),
            F.lit(name).alias("suspect_measure"),
            F.expr(f"{name} - pull_{i} / {matrix_entry_name(i, i)}").alias(
                "expected_value"
            ),
        )
        for i, name in enumerate(MEASURES)
    ]
    readings = observations.select(*READING_KEY, "ingested_at", *MEASURES)
    return (
        lookup_join(readings, models, PLACE_KEY, ["timestamp", "ingested_at"], "left")
        .fillna(defaults)
        .withColumns(deviations)
        .withColumns(weighted_residuals)
        .withColumn("worst", F.greatest(*candidates))
        .select(*readings.columns, "worst", with_pushdown_barrier(fault_score=distance))
    )

"""Cluster places by weather conditions, regardless of location."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.schemas import PLACE_KEY
from skyledger.session import checkpoint

MEASURES = ("temperature", "humidity", "wind_speed")
MAX_ATTEMPTS = 8


def cluster_places_by_weather(
    observations: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return each place's mean measures and the k-means `cluster` of their standardised values.

    Clusters are numbered from 0 and are never empty. There are fewer than `k` only if there are
    fewer than `k` distinct feature vectors.
    """
    places = checkpoint(
        observations.where(weather.is_plausible_reading())
        .groupBy(*PLACE_KEY)
        .agg(*[F.avg(name).alias(f"avg_{name}") for name in MEASURES])
    )
    points = places.withColumn(
        "point", _standardise_features(places, [f"avg_{n}" for n in MEASURES])
    )

    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(k + 1)
    )
    if len(distinct_points) <= k:
        centroids = F.lit(distinct_points).cast("array<array<double>>")
        cluster_id = F.array_position(centroids, F.col("point")) - 1
        return points.select(*places.columns, cluster_id.cast("int").alias("cluster"))

    features = points.withColumn("features", array_to_vector("point"))
    # Random initialisation can pick too few centroids on small inputs, so retry with more steps.
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=2 * (attempt + 1),
            maxIter=50,
            tol=0.01,
            predictionCol="cluster",
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features).select(*places.columns, "cluster")
    raise RuntimeError(f"Found no {k} non-empty clusters in {MAX_ATTEMPTS} attempts.")


def _standardise_features(df: DataFrame, columns: list[str]) -> Column:
    """Return an array of the z-scores of `columns`. Constant columns map to 0."""
    stats = df.agg(
        *[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in columns]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(columns, stats)
        ]
    )

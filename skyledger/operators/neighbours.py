"""Detect spatial outliers by comparing hourly temperatures with the median of nearby places.

Joining every place to every neighbour for every hour would be quadratic in dense areas. Instead,
two prefilters drop the place-hours that cannot be outliers, and the exact median for the remaining
candidates is computed from temperature counts per block of places.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo, times
from skyledger.operators import proximity
from skyledger.operators.series import group_by_place_hour
from skyledger.operators.skew import broadcast_if_small, bloom_prefilter
from skyledger.operators.spatial import NEIGHBOUR_RADIUS_KM, locate_places
from skyledger.schemas import PLACE_KEY
from skyledger.session import checkpoint, checkpoint_to_parquet

# Width of an area in the first prefilter, as a multiple of the neighbour radius.
_AREA_RADII = 4
# Number of temperature bands that the second prefilter divides the tolerance into.
_NUM_BANDS = 8


def neighbour_check(
    observations: DataFrame,
    tolerance: float = 8,
    min_neighbours: int = 2,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Return place-hours that are more than `tolerance` degrees from their neighbours' median."""
    places = checkpoint(proximity.with_clique(locate_places(observations), radius_km))
    clique_pairs = checkpoint(
        proximity.find_nearby_clique_pairs(places, radius_km).select(
            geo.grid_cell(F.col("here.sample"), _AREA_RADII * radius_km).alias("area"),
            "here.clique",
            F.col("there.clique").alias("their_clique"),
        )
    )
    means = group_by_place_hour(observations).agg(
        F.avg("temperature").alias("temperature")
    )
    located = means.join(broadcast_if_small(places.drop("layer")), list(PLACE_KEY))
    hourly = checkpoint_to_parquet(located, "place-hours")
    candidates = _filter_by_band_counts(
        _filter_by_area_spread(hourly, clique_pairs, tolerance), clique_pairs, tolerance
    )
    return (
        _with_neighbour_median(candidates, hourly, places, radius_km)
        .where(F.col("neighbours") >= min_neighbours)
        .where(F.abs(F.col("temperature") - F.col("neighbour_temp")) > tolerance)
    )


def _filter_by_area_spread(
    hourly: DataFrame, clique_pairs: DataFrame, tolerance: float
) -> DataFrame:
    """Keep place-hours in or next to an area whose temperature range exceeds `tolerance`.

    The Bloom filter may return a few false positives, which the exact median check removes.
    """
    areas = (
        clique_pairs.select(F.xxhash64("area"), "their_clique")
        .distinct()
        .toDF("area", "clique")
    )
    areas = broadcast_if_small(areas)
    candidate_keys = (
        hourly.join(areas, "clique")
        .groupBy("area", "hour")
        .agg((F.max("temperature") - F.min("temperature")).alias("span"))
        .where(F.col("span") > tolerance)
        .join(areas, "area")
        .select("clique", "hour")
    )
    return bloom_prefilter(hourly, candidate_keys)


def _filter_by_band_counts(
    hourly: DataFrame, clique_pairs: DataFrame, tolerance: float
) -> DataFrame:
    """Keep place-hours that may be outliers, based on counts per clique and temperature band.

    The median can be out of tolerance only if at least half of the neighbours are. A place is
    therefore ruled out when the neighbours in its own clique that are definitely within tolerance
    outnumber all nearby places that might not be.
    """
    band = F.rint(F.col("temperature") * (_NUM_BANDS / tolerance))
    banded = checkpoint_to_parquet(hourly.withColumn("band", band), "banded-hours")
    band_key = ["clique", "hour", "band"]
    band_counts = banded.groupBy(*band_key).count()
    neighbour_counts = band_counts.toDF("their_clique", "hour", "their_band", "places")
    within_tolerance = F.abs(F.col("band") - F.col("their_band")) < _NUM_BANDS
    same_clique = F.col("clique") == F.col("their_clique")
    candidate_bands = (
        band_counts.join(clique_pairs, "clique")
        .join(neighbour_counts, ["their_clique", "hour"])
        .groupBy(*band_key)
        .agg(
            (F.sum(F.when(within_tolerance & same_clique, F.col("places"))) - 1).alias(
                "agreeing"
            ),
            F.sum(F.when(~within_tolerance, F.col("places"))).alias("differing"),
        )
        .where(F.col("differing") >= F.col("agreeing"))
    )
    return banded.join(candidate_bands, band_key, "left_semi").drop("clique", "band")


def _with_neighbour_median(
    candidates: DataFrame, hourly: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Add each candidate's count of `neighbours` and their median temperature for that hour."""
    points = places.select("point").distinct()
    cell_sizes = proximity.choose_cell_sizes(points, radius_km)
    blocks = proximity.containing_blocks(cell_sizes)
    join_key = ["hour", "block"]
    nearby = proximity.blocks_in_reach(candidates, points, radius_km, cell_sizes)
    nearby = nearby.withColumn("own", F.array_contains(blocks, F.col("block"))).drop(
        "point"
    )
    candidate_blocks = checkpoint_to_parquet(nearby, "blocks-in-reach")
    temp_counts = (
        bloom_prefilter(
            hourly.withColumn("block", F.explode(blocks)),
            candidate_blocks.select(*join_key),
        )
        .groupBy(*join_key, F.col("temperature").alias("theirs"))
        .count()
    )
    includes_self = F.col("own") & (F.col("theirs") == F.col("temperature"))
    hour_start = times.bucket_start(F.col("hour"), times.HOUR)
    return (
        candidate_blocks.join(temp_counts, join_key)
        .withColumn("others", F.col("count") - includes_self.cast("int"))
        .groupBy(*PLACE_KEY, hour_start.alias("hour_start"), "temperature")
        .agg(
            F.percentile("theirs", 0.5, F.col("others")).alias("neighbour_temp"),
            F.sum("others").alias("neighbours"),
        )
    )

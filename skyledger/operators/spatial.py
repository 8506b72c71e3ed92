"""Spatial analysis: nearest neighbours, imputation, temperature grids, regions and frost events."""

import itertools
import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo, times, weather
from skyledger.operators import filters, proximity
from skyledger.operators.newest import get_latest_readings
from skyledger.operators.reports import FRESHNESS_WINDOW
from skyledger.operators.skew import fits_broadcast, lookup_join
from skyledger.schemas import PLACE_KEY
from skyledger.session import checkpoint

NEIGHBOUR_RADIUS_KM = 50.0

_HOPS_PER_PRUNE = 4
_CONTRIBUTION_COLUMNS = ("total", "offered")


def locate_places(observations: DataFrame) -> DataFrame:
    """Return each place with the `point` from its latest reading."""
    latest = get_latest_readings(observations, PLACE_KEY, ["latitude", "longitude"])
    return latest.select(
        *PLACE_KEY, geo.point(F.col("latitude"), F.col("longitude")).alias("point")
    )


def former_positions(observations: DataFrame) -> DataFrame:
    """Return each place's positions other than its current one, with first and last seen times.

    A station that has moved far mixes two climates in one series.
    """
    coordinates = ["latitude", "longitude"]
    positions = observations.groupBy(*PLACE_KEY, *coordinates).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count("*").alias("readings"),
    )
    former = geo.point(*map(F.col, coordinates))
    current = F.col("point")
    return (
        lookup_join(
            positions, checkpoint(locate_places(observations)), PLACE_KEY, coordinates
        )
        .where(
            (former["latitude"] != current["latitude"])
            | (former["longitude"] != current["longitude"])
        )
        .select(
            *positions.columns,
            geo.great_circle_km(former, current).alias("distance_km"),
        )
    )


def nearby_places(
    observations: DataFrame, count: int = 3, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Find each place's `count` nearest neighbours within the radius, breaking ties by name."""
    places = checkpoint(locate_places(observations))
    # Request one extra neighbour, since a place may match itself.
    candidates = proximity.nearest(places, PLACE_KEY, count + 1, radius_km)
    neighbours = F.filter(
        "nearest",
        lambda x: (x["city"] != F.col("city")) | (x["country"] != F.col("country")),
    )
    ranked = places.join(candidates, "point").select(
        *PLACE_KEY, F.posexplode(F.slice(neighbours, 1, count))
    )
    return ranked.select(
        *PLACE_KEY,
        (F.col("pos") + 1).alias("position"),
        F.col("col.city").alias("neighbour_city"),
        F.col("col.country").alias("neighbour_country"),
        "col.distance_km",
    )


def temperature_grid(
    observations: DataFrame,
    as_of: datetime,
    nodes_per_degree: int = 4,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Interpolate current temperatures onto a regular grid, weighted by inverse squared distance.

    Each reading is exploded to the grid nodes within its radius, which avoids a join.
    """
    fresh = filters.filter_trailing_window(observations, as_of, FRESHNESS_WINDOW).where(
        weather.is_plausible_temperature()
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    pole_index = 90 * nodes_per_degree
    lon_count = 360 * nodes_per_degree

    lat_delta = math.degrees(radius_km / geo.EARTH_RADIUS_KM)
    first_row = F.greatest(
        F.floor((latitude - lat_delta) * nodes_per_degree), F.lit(-pole_index)
    )
    last_row = F.least(
        F.ceil((latitude + lat_delta) * nodes_per_degree), F.lit(pole_index)
    )
    node_latitude = F.col("lat_index") / nodes_per_degree

    lon_delta = geo.max_longitude_delta(latitude, node_latitude, radius_km)
    first_col = F.floor((longitude - lon_delta) * nodes_per_degree)
    last_col = F.least(
        F.ceil((longitude + lon_delta) * nodes_per_degree), first_col + (lon_count - 1)
    )
    wrapped = (
        F.pmod(F.col("unwrapped") + lon_count // 2, F.lit(lon_count)) - lon_count // 2
    )

    node = geo.point(node_latitude, F.col("lon_index") / nodes_per_degree)
    weight = 1 / F.pow(F.greatest("distance", F.lit(1.0)), 2)
    return (
        get_latest_readings(fresh, PLACE_KEY, ["latitude", "longitude", "temperature"])
        .withColumn(
            "lat_index",
            F.explode(F.sequence(first_row.cast("int"), last_row.cast("int"))),
        )
        .withColumn("unwrapped", F.explode(F.sequence(first_col, last_col)))
        .withColumn("lon_index", wrapped.cast("int"))
        .withColumn(
            "distance", geo.great_circle_km(geo.point(latitude, longitude), node)
        )
        .where(F.col("distance") <= radius_km)
        .groupBy("lat_index", "lon_index")
        .agg(
            F.count("*").alias("places"),
            (F.sum(weight * F.col("temperature")) / F.sum(weight)).alias("temperature"),
        )
    )


def weather_regions(
    observations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group neighbouring places into connected components, each named by its lowest place key."""
    places = checkpoint(proximity.with_clique(locate_places(observations), radius_km))
    components = proximity.assign_connected_groups(places, radius_km)
    min_place_key = F.min(F.struct(*PLACE_KEY))
    regions = components.groupBy("group").agg(
        min_place_key["city"].alias("region_city"),
        min_place_key["country"].alias("region_country"),
        F.count("*").alias("region_size"),
    )
    # One region may contain most places, so join on clique to avoid skew.
    by_clique = components.select("clique", "group").distinct().join(regions, "group")
    return places.join(by_clique, "clique").select(*PLACE_KEY, *regions.columns[1:])


def freezing_events(
    observations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group freezing place-days into events, linking same-day neighbours and consecutive dates."""
    freezing = (
        observations.where(weather.is_plausible_temperature())
        .groupBy(*PLACE_KEY, times.utc_date("timestamp").alias("date"))
        .agg(F.avg("temperature").alias("avg_temp"))
        .where(F.col("avg_temp") < 0)
        .join(locate_places(observations), list(PLACE_KEY))
    )
    days = checkpoint(
        proximity.with_clique(freezing, radius_km, layer=F.unix_date("date"))
    )
    prev_day = Window.partitionBy(*PLACE_KEY).orderBy("layer").rangeBetween(-1, -1)
    temporal_edges = days.select(
        F.max("clique").over(prev_day).alias("a"), F.col("clique").alias("b")
    )

    members = (
        proximity.assign_connected_groups(days, radius_km, temporal_edges.dropna())
        .groupBy("group", *PLACE_KEY)
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.min("avg_temp").alias("avg_temp"),
        )
    )
    events = members.groupBy("group").agg(
        F.min(F.struct("start_date", *PLACE_KEY)).alias("origin"),
        F.max("end_date").alias("end_date"),
        F.count("*").alias("places"),
        F.sum("days").alias("place_days"),
        F.min("avg_temp").alias("lowest_avg_temp"),
    )
    return events.select("origin.*", *events.columns[2:])


def fill_from_neighbours(
    observations: DataFrame, as_of: datetime, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return a current temperature for every place, imputing missing values from neighbours.

    A reporting place has `fill_round` 0. Any other takes the mean of its neighbours as soon as one
    of them has a value, and `fill_round` counts the hops. Both stay null for unreachable places.
    """
    reported = (
        filters.filter_trailing_window(observations, as_of, FRESHNESS_WINDOW)
        .where(weather.is_plausible_temperature())
        .groupBy(*PLACE_KEY)
        .agg(F.avg("temperature").alias("reported"))
    )
    places = checkpoint(
        locate_places(observations).join(reported, list(PLACE_KEY), "left")
    )
    is_missing = F.col("reported").isNull()
    return places.join(
        _propagate_temperatures(places, radius_km), "point", "left"
    ).select(
        *PLACE_KEY,
        F.coalesce("reported", "temperature").alias("temperature"),
        F.when(is_missing, F.col("hops")).otherwise(0).alias("fill_round"),
    )


def _propagate_temperatures(places: DataFrame, radius_km: float) -> DataFrame:
    """Compute `temperature` and `hops` for points with missing values by breadth-first search.

    An unfilled place has no neighbour filled before the last hop, so only that hop's values (the
    frontier) are propagated. Filled places are pruned every few hops, so the cost of following a
    long chain depends only on the remaining places.
    """
    points = places.select("point").distinct()
    cell_sizes = proximity.choose_cell_sizes(points, radius_km)
    missing = places.where(F.col("reported").isNull()).groupBy("point").count()
    nearby_blocks = checkpoint(
        proximity.blocks_in_reach(missing, points, radius_km, cell_sizes)
    )

    frontier = places.dropna(subset="reported").select(
        "point",
        F.lit(1).cast("long").alias("count"),
        F.col("reported").alias("temperature"),
    )
    filled = empty_df = frontier.limit(0).withColumn("hops", F.lit(0))
    pruned_batches = []
    for hops in itertools.count(1):
        reached = _compute_next_hop(nearby_blocks, frontier, cell_sizes).join(
            filled, "point", "left_anti"
        )
        filled = checkpoint(filled.unionByName(reached.withColumn("hops", F.lit(hops))))
        frontier = filled.where(F.col("hops") == hops)
        if frontier.isEmpty():
            return reduce(DataFrame.unionByName, pruned_batches, filled)
        if hops % _HOPS_PER_PRUNE == 0:
            nearby_blocks = checkpoint(nearby_blocks.join(filled, "point", "left_anti"))
            pruned_batches.append(filled)
            filled = empty_df


def _compute_next_hop(
    nearby_blocks: DataFrame, frontier: DataFrame, cell_sizes: Sequence[float]
) -> DataFrame:
    """Average the `frontier` temperatures within range of each point.

    A small frontier is broadcast to avoid shuffling `nearby_blocks`.
    """
    contributions = frontier.select(
        F.explode(proximity.containing_blocks(cell_sizes)).alias("block"),
        (F.col("temperature") * F.col("count")).alias("total"),
        F.col("count").alias("offered"),
    )
    by_block = contributions.groupBy("block").agg(
        *[F.sum(name).alias(name) for name in _CONTRIBUTION_COLUMNS]
    )
    return (
        nearby_blocks.join(
            F.broadcast(by_block) if fits_broadcast(contributions) else by_block,
            "block",
        )
        .groupBy("point", "count")
        .agg((F.sum("total") / F.sum("offered")).alias("temperature"))
    )

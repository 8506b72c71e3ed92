"""Exact radius searches that avoid all-pairs comparisons, even in dense areas.

Every input has a `point` column built by `geo.point`. Grid cells and bounding boxes only accept
or prune pairs when the result is certain; borderline pairs use the great-circle distance.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.components import connected_components, relabel
from skyledger.operators.newest import top_n_per_key
from skyledger.session import checkpoint

# Cells with more points than this are subdivided.
CROWD = 128
# Cell pairs that need more point comparisons than this are subdivided.
MAX_COMPARISONS = 1_024
# Tolerance of one millimetre: far above rounding error and far below any real distance.
MARGIN_KM = 1e-6


def choose_cell_sizes(points: DataFrame, radius_km: float) -> list[float]:
    """Return cell sizes from twice the radius, dividing by four until no cell exceeds `CROWD`."""
    cell_sizes = [2 * radius_km]
    while cell_sizes[-1] > MARGIN_KM:
        cell_counts = points.groupBy(
            geo.grid_cell(F.col("point"), cell_sizes[-1])
        ).count()
        if cell_counts.where(F.col("count") > CROWD).isEmpty():
            break
        cell_sizes.append(cell_sizes[-1] / 4)
    return cell_sizes


def explode_nearby_cells(
    rows: DataFrame, box: Column, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Explode each row into every `cell` that may contain a point within `radius_km` of its box."""
    radius_km += MARGIN_KM
    exploded = rows
    for axis in geo.AXES:
        min_index = F.floor((box["low"][axis] - radius_km) / cell_size_km)
        max_index = F.floor((box["high"][axis] + radius_km) / cell_size_km)
        exploded = exploded.withColumn(
            axis, F.explode(F.sequence(min_index, max_index))
        )
    return exploded.select(*rows.columns, F.struct(*geo.AXES).alias("cell"))


def nearest(
    rows: DataFrame, id_columns: Sequence[str], k: int, radius_km: float
) -> DataFrame:
    """Find up to `k` nearest neighbours within the radius of each distinct point.

    The `nearest` array holds structs of `distance_km` and `id_columns` in ascending order, and
    includes the rows at the point itself. Points in dense areas are resolved with a small radius.
    The search only expands for points with fewer than `k` neighbours, and few of those can be
    near any one row.
    """
    candidates = checkpoint(top_n_per_key(rows, ["point"], id_columns, k))
    pending_points = candidates.where(F.col("position") == 1).select("point")
    neighbours = candidates.select(*id_columns, F.col("point").alias("other"))
    sort_columns = ["distance_km", *id_columns]
    results = []
    for cell_size in reversed(choose_cell_sizes(pending_points, radius_km)):
        search_radius = cell_size / 2
        pairs = (
            explode_nearby_cells(
                pending_points, geo.point_box(F.col("point")), search_radius, cell_size
            )
            .join(
                neighbours.withColumn("cell", geo.grid_cell(F.col("other"), cell_size)),
                "cell",
            )
            .withColumn(
                "distance_km", geo.great_circle_km(F.col("point"), F.col("other"))
            )
            .where(F.col("distance_km") <= search_radius)
        )
        neighbour_lists = (
            top_n_per_key(pairs, ["point"], sort_columns, k)
            .groupBy("point")
            .agg(F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("nearest"))
        )
        if search_radius < radius_km:
            neighbour_lists = checkpoint(neighbour_lists.where(F.size("nearest") == k))
            pending_points = checkpoint(
                pending_points.join(neighbour_lists, "point", "left_anti")
            )
        results.append(neighbour_lists)
    return reduce(DataFrame.unionByName, results)


def with_clique(
    rows: DataFrame, radius_km: float, layer: Column | None = None
) -> DataFrame:
    """Add `clique`, the ID of a grid cell whose points are all within the radius of each other.

    Rows with different integer `layer` values, such as day numbers, never share a clique or count
    as neighbours.
    """
    cell_size = _clique_cell_size(radius_km)
    index_offset = math.ceil(geo.EARTH_RADIUS_KM / cell_size) + 1
    cell = geo.grid_cell(F.col("point"), cell_size)
    clique_id = layer = (F.lit(0) if layer is None else layer).cast("long")
    for axis in geo.AXES:
        clique_id = clique_id * (2 * index_offset) + cell[axis] + index_offset
    return rows.withColumns({"layer": layer, "clique": clique_id})


def find_nearby_clique_pairs(rows: DataFrame, radius_km: float) -> DataFrame:
    """Return candidate clique pairs (`here`, `there`) that may have points within the radius.

    Each side is a struct of `clique`, `box`, `size` and a `sample` point. A clique pairs with
    itself and with a bounded number of others, regardless of the number of points.
    """
    left = (
        rows.groupBy("layer", "clique")
        .agg(_clique_summary().alias("here"))
        .drop("clique")
    )
    join_cell_size = 4 * _clique_cell_size(radius_km)
    right = left.select(
        "layer",
        F.col("here").alias("there"),
        geo.grid_cell(F.col("here.box.low"), join_cell_size).alias("cell"),
    )
    return (
        explode_nearby_cells(left, F.col("here.box"), radius_km, join_cell_size)
        .join(right, ["layer", "cell"])
        .where(_may_be_within_radius(F.col("here.box"), F.col("there.box"), radius_km))
        .select("here", "there")
    )


def assign_connected_groups(
    rows: DataFrame, radius_km: float, extra_edges: DataFrame | None = None
) -> DataFrame:
    """Add `group`, the connected component formed by linking points within the radius.

    Rows must have a `clique` column. The graph has one node per clique, so dense areas add no
    further edges. `extra_edges` holds additional clique pairs (`a`, `b`) to treat as connected.
    """
    edges = _find_clique_edges(rows, radius_km)
    if extra_edges is not None:
        edges = edges.unionByName(extra_edges)
    return relabel(
        rows.withColumn("group", F.col("clique")), "group", connected_components(edges)
    )


def containing_blocks(cell_sizes: Sequence[float]) -> Column:
    """Return a point's blocks: its cell at every size but the coarsest, then the point itself."""
    return F.array(*_block_path(cell_sizes)[1:])


def blocks_in_reach(
    targets: DataFrame, points: DataFrame, radius_km: float, cell_sizes: Sequence[float]
) -> DataFrame:
    """Join each target to disjoint `block`s that cover exactly the points within its radius.

    A block fully inside the radius represents all its points, so a sum over a dense area needs
    only one row. Only blocks that cross the radius boundary are subdivided.
    """
    path = _block_path(cell_sizes)
    target_box = geo.point_box(F.col("point"))
    frontier = explode_nearby_cells(
        targets, target_box, radius_km, cell_sizes[0]
    ).select(*targets.columns, _cell_block(0, F.col("cell")).alias("parent"))

    def get_child_blocks(level: int) -> DataFrame:
        return points.select(
            path[level - 1].alias("parent"),
            path[level].alias("block"),
            F.col("point").alias("at"),
        )

    is_contained = (
        geo.max_chord_km(target_box, F.col("box"))
        <= geo.chord_km(radius_km) - MARGIN_KM
    )
    results = []
    for level in range(1, len(cell_sizes)):
        points_by_block = get_child_blocks(level).groupBy("parent", "block")
        candidates = frontier.join(
            points_by_block.agg(geo.bounding_box(F.col("at")).alias("box")), "parent"
        )
        candidates = candidates.where(
            _may_be_within_radius(target_box, F.col("box"), radius_km)
        )
        candidates = checkpoint(
            candidates.select(*targets.columns, "block", is_contained.alias("whole"))
        )
        results.append(candidates.where("whole").drop("whole"))
        frontier = candidates.where(~F.col("whole")).select(
            *targets.columns, F.col("block").alias("parent")
        )
    leaf_blocks = frontier.join(get_child_blocks(len(cell_sizes)), "parent")
    within_radius = geo.great_circle_km(F.col("point"), F.col("at")) <= radius_km
    results.append(leaf_blocks.where(within_radius).select(*targets.columns, "block"))
    return reduce(DataFrame.unionByName, results)


def _find_clique_edges(rows: DataFrame, radius_km: float) -> DataFrame:
    """Return edges (`a`, `b`) between cliques that have a pair of points within the radius.

    A cell pair yields an edge immediately if its sample points are within the radius. Otherwise,
    small pairs are compared point by point, and large pairs are subdivided and pruned by
    bounding box.
    """
    left, right = F.col("here"), F.col("there")
    points = rows.select("clique", "point").distinct()
    pairs = (
        find_nearby_clique_pairs(rows, radius_km)
        .withColumns({"a": left["clique"], "b": right["clique"]})
        .where(F.col("a") < F.col("b"))
    )
    within_radius = geo.great_circle_km(left["sample"], right["sample"]) <= radius_km
    leaf_cells = points.select(
        F.struct("clique", F.col("point").alias("sample")).alias("part")
    )

    cell_size = _clique_cell_size(radius_km)
    edges = []
    while True:
        pairs = checkpoint(pairs)
        is_large = (left["size"] > MAX_COMPARISONS / right["size"]) & (
            cell_size > MARGIN_KM
        )
        sample_edges = pairs.where(within_radius).select("a", "b")
        point_pairs = _subdivide_cell_pairs(
            pairs.where(~within_radius & ~is_large), leaf_cells, cell_size
        )
        edges += [sample_edges, point_pairs.where(within_radius).select("a", "b")]

        unresolved_pairs = pairs.where(~within_radius & is_large)
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        points_by_subcell = points.groupBy(
            "clique", geo.grid_cell(F.col("point"), cell_size / 4)
        )
        pairs = _subdivide_cell_pairs(
            unresolved_pairs.join(sample_edges, ["a", "b"], "left_anti"),
            points_by_subcell.agg(_clique_summary().alias("part")).select("part"),
            cell_size,
        ).where(_may_be_within_radius(left["box"], right["box"], radius_km))
        cell_size /= 4


def _subdivide_cell_pairs(
    pairs: DataFrame, subcells: DataFrame, cell_size_km: float
) -> DataFrame:
    """Expand each cell pair (`here`, `there`) into all pairs of their subcells (`part`)."""

    def build_join_key(name: str) -> Column:
        return F.struct(
            f"{name}.clique", geo.grid_cell(F.col(f"{name}.sample"), cell_size_km)
        )

    for side in ("here", "there"):
        children = subcells.select(
            build_join_key("part").alias("cell"), F.col("part").alias(side)
        )
        pairs = (
            pairs.withColumn("cell", build_join_key(side))
            .drop(side)
            .join(children, "cell")
            .drop("cell")
        )
    return pairs


def _clique_summary() -> Column:
    """Aggregate points of one clique into its ID, bounding `box`, `size` and a `sample` point."""
    return F.struct(
        "clique",
        geo.bounding_box(F.col("point")).alias("box"),
        F.count("*").alias("size"),
        F.min("point").alias("sample"),
    )


def _may_be_within_radius(box: Column, other_box: Column, radius_km: float) -> Column:
    return geo.min_chord_km(box, other_box) <= geo.chord_km(radius_km) + MARGIN_KM


def _clique_cell_size(radius_km: float) -> float:
    return (geo.chord_km(radius_km) - MARGIN_KM) / math.sqrt(3)


def _block_path(cell_sizes: Sequence[float]) -> list[Column]:
    point = F.col("point")
    cells = [
        _cell_block(level, geo.grid_cell(point, size))
        for level, size in enumerate(cell_sizes)
    ]
    return [
        *cells,
        _block(len(cell_sizes), point["latitude"], point["longitude"], F.lit(0)),
    ]


def _cell_block(level: int, cell: Column) -> Column:
    return _block(level, *[cell[axis] for axis in geo.AXES])


def _block(level: int, *position: Column) -> Column:
    coords = [
        coord.cast("double").alias(axis) for axis, coord in zip(geo.AXES, position)
    ]
    return F.struct(F.lit(level).alias("level"), *coords)

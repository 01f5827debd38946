"""Geospatial radius search that avoids enumerating all pairs in dense areas.

Coordinates are converted to 3D Cartesian points, so the poles and the date line need no special
handling, and great-circle distances become chord lengths.

Each point is joined to the grid cells in range, its `area`s. Usually a cell's minimum-key point is
in range and no further search is needed. Otherwise a sparse cell is compared point by point, and a
dense cell is subdivided, searching only the subcells that could still improve on the point's `best`.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    struct,
    when,
)

from epiloom.operators.reuse import materialize, materialize_with_metric

EARTH_RADIUS_KM = 6371.0

# A cell with more points than this is subdivided instead of being compared point by point.
DENSE_CELL_THRESHOLD = 32

_AXES = ("x", "y", "z")
_SUBDIVISION = 4


def find_min_neighbours(
    points: DataFrame,
    key: str,
    radius_km: float,
    within: Sequence[str] = (),
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """For each point and nearby grid cell, find the cell's minimum-key point within the radius.

    `points` has `latitude`, `longitude` and an orderable `key` that is unique per `within` group;
    only rows in the same group can be neighbours. The result has the `within` columns, `key` and
    `neighbour`, which is another row's key or the point's own.

    The number of output rows per point is bounded regardless of its neighbour count, with two exact
    guarantees. The minimum over a point's rows is its minimum neighbour overall. And because cells
    are small enough that all points in a cell are neighbours, the output has the same connected
    components as the full set of neighbour pairs.
    """
    if not 0 < radius_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            "the radius must be positive and at most half way around the globe"
        )
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    cell_width = 0.999 * chord_km / math.sqrt(3)
    group = struct(*within) if within else lit(0)
    point = struct(col(key).alias("key"), *_to_cartesian())
    xyz_points = materialize(points.select(group.alias("group"), point.alias("point")))

    cells, max_cell_points = materialize_with_metric(
        _aggregate_cells(xyz_points, cell_width), F.max("size")
    )
    candidates = _join_nearby_cells(xyz_points, cells, chord_km)
    matches_by_level = []
    while True:
        matches_by_level.append(
            _find_points_in_range(
                candidates, xyz_points, cell_width, chord_km, dense_threshold
            )
        )
        if (max_cell_points or 0) <= dense_threshold:
            break
        dense_candidates, remaining_count = materialize_with_metric(
            _prune_dense_cells(candidates, chord_km, dense_threshold), count("*")
        )
        if not remaining_count:
            break
        cell_width /= _SUBDIVISION
        cells, max_cell_points = materialize_with_metric(
            _aggregate_cells(xyz_points, cell_width), F.max("size")
        )
        candidates = _join_subcells(dense_candidates, cells, chord_km)

    matches = reduce(DataFrame.unionByName, matches_by_level)
    min_neighbours = matches.groupBy("group", col("point.key").alias(key), "area").agg(
        F.min("least.key").alias("neighbour")
    )
    return min_neighbours.select(
        *(f"group.{column}" for column in within), key, "neighbour"
    )


def _to_cartesian() -> list[Column]:
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return [
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    ]


def _null_key() -> Column:
    """Return a null with the key's data type."""
    return when(lit(False), col("point.key"))


def _grid_cell(point: Column, cell_width: float) -> Column:
    return struct(*(floor(point[axis] / cell_width).alias(axis) for axis in _AXES))


def _is_norm_within(deltas: Sequence[Column], chord_km: float) -> Column:
    return sum(delta * delta for delta in deltas) <= chord_km * chord_km


def _is_within_distance(point: Column, other: Column, chord_km: float) -> Column:
    return _is_norm_within([point[axis] - other[axis] for axis in _AXES], chord_km)


def _is_box_within_distance(point: Column, chord_km: float) -> Column:
    nearest = {a: least(greatest(point[a], f"low_{a}"), f"high_{a}") for a in _AXES}
    return _is_norm_within([point[axis] - nearest[axis] for axis in _AXES], chord_km)


def _aggregate_cells(xyz_points: DataFrame, cell_width: float) -> DataFrame:
    """Return the point count, minimum-key point and bounding box of each non-empty cell."""
    point = col("point")
    return xyz_points.groupBy("group", _grid_cell(point, cell_width).alias("cell")).agg(
        count("*").alias("size"),
        F.min(point).alias("least"),
        *(F.min(point[axis]).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(point[axis]).alias(f"high_{axis}") for axis in _AXES),
    )


def _join_nearby_cells(
    xyz_points: DataFrame, cells: DataFrame, chord_km: float
) -> DataFrame:
    """Join points to cells whose bounding box is in range, using a coarser grid as the join key."""
    block_width = 3 * chord_km
    margin = 1.001 * chord_km
    for axis in _AXES:
        first_block = floor((col(f"low_{axis}") - margin) / block_width)
        last_block = floor((col(f"high_{axis}") + margin) / block_width)
        cells = cells.withColumn(axis, explode(sequence(first_block, last_block)))
    block = _grid_cell(col("point"), block_width)
    points_with_block = xyz_points.withColumns({axis: block[axis] for axis in _AXES})
    return (
        points_with_block.join(cells, ["group", *_AXES])
        .filter(_is_box_within_distance(col("point"), chord_km))
        .select("group", "point", col("cell").alias("area"), "cell", "size", "least")
        .withColumn("best", _null_key())
    )


def _join_subcells(
    dense_candidates: DataFrame, cells: DataFrame, chord_km: float
) -> DataFrame:
    parents = dense_candidates.withColumnRenamed("cell", "parent")
    children = cells.withColumn("parent", _grid_cell(col("cell"), _SUBDIVISION))
    return (
        parents.join(children, ["group", "parent"])
        .filter(_is_box_within_distance(col("point"), chord_km))
        .select("group", "point", "area", "cell", "size", "least", "best")
    )


def _prune_dense_cells(
    candidates: DataFrame, chord_km: float, dense_threshold: int
) -> DataFrame:
    """Keep dense cells that may contain a smaller neighbour key than the best found in their area."""
    matched_key = when(
        _is_within_distance(col("point"), col("least"), chord_km), col("least.key")
    )
    best_key = F.min(least(matched_key, "best")).over(
        Window.partitionBy("group", "point.key", "area")
    )
    can_improve = col("best").isNull() | (col("least.key") < col("best"))
    return (
        candidates.withColumn("best", best_key)
        .filter((col("size") > dense_threshold) & can_improve)
        .select("group", "point", "area", "cell", "best")
    )


def _find_points_in_range(
    candidates: DataFrame,
    xyz_points: DataFrame,
    cell_width: float,
    chord_km: float,
    dense_threshold: int,
) -> DataFrame:
    """Return each cell's minimum-key point if in range, or else a sparse cell's in-range points."""
    point = col("point")
    needs_members = ~_is_within_distance(point, col("least"), chord_km) & col(
        "size"
    ).between(2, dense_threshold)
    cell_key = struct(
        "group", _grid_cell(point, cell_width).alias("cell"), _null_key().alias("key")
    )
    members = xyz_points.select(cell_key.alias("home"), point.alias("member"))
    # Candidates that need no members get a unique join key, so they never match a dense cell.
    join_key = struct("group", "cell", when(~needs_members, point["key"]).alias("key"))
    return (
        candidates.join(members, join_key == col("home"), "left")
        .select("group", "point", "area", coalesce("member", "least").alias("least"))
        .filter(_is_within_distance(point, col("least"), chord_km))
    )

"""Spatial joins on polygon intersection. Inputs are materialized tables of pieces (see ``operators.pieces``).

Two polygons intersect if their boundaries intersect or, failing that, if one contains the other, which can be tested
with any single vertex. Both tests join small pieces, so large rings such as coastlines are processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.functions.sphere import Box
from tallywharf.operators.box_join import overlap_join
from tallywharf.operators.pieces import (
    explode_edges,
    box_extent,
    extend_boxes_south,
    split_large_pieces,
)

_RING_PAIR_COLUMNS = (
    "struct(a.name, a.landmass) AS one",
    "struct(b.name, b.landmass) AS other",
)


def find_intersecting_rings(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_name``, ``left_landmass``, ``right_name`` and ``right_landmass`` for each intersecting pair."""
    pieces = left.selectExpr("*", "true AS is_left").union(
        right.selectExpr("*", "false")
    )
    # Test containment in both directions with one join by matching each vertex to pieces from the opposite side.
    contained = _find_contained_rings(
        pieces.withColumn("is_left", ~pieces["is_left"]), pieces, ["is_left"]
    )
    containment_pairs = contained.selectExpr(
        "IF(is_left, other, one)", "IF(is_left, one, other)"
    )
    extent = _large_extent_threshold(pieces)
    intersections = _find_edge_intersections(
        overlap_join(
            split_large_pieces(left, extent), split_large_pieces(right, extent)
        )
    )
    pairs = intersections.union(containment_pairs).select("one.*", "other.*")
    return pairs.toDF(
        "left_name", "left_landmass", "right_name", "right_landmass"
    ).distinct()


def find_neighbour_pairs(pieces: DataFrame) -> DataFrame:
    """Return the distinct pairs of names whose polygons intersect, with ``left_name`` < ``right_name``."""
    boundaries = split_large_pieces(pieces, _large_extent_threshold(pieces))
    intersections = _find_edge_intersections(
        overlap_join(boundaries, boundaries).filter("a.name < b.name")
    )
    pairs = intersections.union(
        _find_contained_rings(pieces, pieces).filter("one.name <> other.name")
    )
    ordered = pairs.select(
        F.least("one.name", "other.name"), F.greatest("one.name", "other.name")
    )
    return ordered.toDF("left_name", "right_name").distinct()


def _large_extent_threshold(pieces: DataFrame) -> float:
    """Return eight times the geometric mean of the piece extents. A larger box would cover dozens of typical ones."""
    geometric_mean = f"exp(avg(ln({box_extent(Box.named(''))})))"
    return pieces.selectExpr(f"8 * coalesce({geometric_mean}, 1)").first()[0]


def _find_edge_intersections(piece_pairs: DataFrame) -> DataFrame:
    """Return the ring pair (``one``, ``other``) for each pair of intersecting edges.

    Edges of the larger piece are pruned against the smaller piece's bounding box before the pairwise comparison.
    """
    a_is_larger = " >= ".join(
        f"{side}.max_lon - {side}.min_lon + {side}.max_lat - {side}.min_lat"
        for side in "ab"
    )
    columns = ("lons", "lats", *Box._fields)
    large_columns = {
        f"large_{name}": f"IF(a_is_larger, a.{name}, b.{name})" for name in columns[:2]
    }
    small_columns = {
        f"small_{name}": f"IF(a_is_larger, b.{name}, a.{name})" for name in columns
    }
    df = piece_pairs.withColumn("a_is_larger", F.expr(a_is_larger))
    df = df.select(
        *map(F.expr, _RING_PAIR_COLUMNS),
        evaluate_once(**large_columns, **small_columns),
    )

    small_box = Box.named("small_")
    df, edge, box = explode_edges(df, "large_")
    df = df.filter(box.meets(small_box)).select(
        "*", evaluate_once(passes_by=edge.passes_by(small_box))
    )
    df, other_edge, other_box = explode_edges(
        df.filter("NOT passes_by"), "small_", "other_edge"
    )
    candidates = df.filter(box.meets(other_box)).select(
        "*", evaluate_once(sides=f"array({', '.join(edge.sides_with(other_edge))})")
    )
    intersections = candidates.filter(
        f"{edge.shares_vertex(other_edge)} OR array_min(sides) >= 0 OR array_max(sides) <= 0"
    )
    return intersections.select("one", "other")


def _find_contained_rings(
    inner: DataFrame, outer: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Pair each ``inner`` ring (``one``) with each ``outer`` ring (``other``) that contains its first vertex."""
    bounds = (
        f"{axis}s[0] AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    )
    vertices = inner.filter("is_first").selectExpr(
        *join_keys, "name", "landmass", *bounds
    )
    candidates, edge, _ = explode_edges(
        overlap_join(
            vertices, extend_boxes_south(outer), join_keys, square_cells=False
        ),
        "b.",
    )
    lon, lat = "a.min_lon", "a.min_lat"
    crossings = candidates.filter(
        f"{edge.spans(lon)} AND {edge.tan_latitude_at(lon)} > tan(radians({lat}))"
    )
    counts = crossings.groupBy(
        *map(F.expr, _RING_PAIR_COLUMNS), *(f"b.{key}" for key in join_keys)
    ).count()
    return counts.filter("count % 2 = 1").drop("count")

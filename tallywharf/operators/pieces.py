"""Split polygons into small rows so that no task has to hold a very large ring, such as a coastline.

A *piece* is a short sequence of consecutive edges of a closed ring. Each piece has the ring key, its vertices in
``lons`` and ``lats``, a bounding box (``min_lon`` to ``max_lat``) that accounts for great-circle curvature, and
``ring_min_lat``, a lower bound on the latitude of the whole ring. ``is_first`` is true for one piece per ring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.functions.sphere import Box, Edge, Point
from tallywharf.operators.ordering import number_rows
from tallywharf.operators.rings import RING_KEYS
from tallywharf.operators.skew import find_hot_keys, lookup_join, split_by_hot_keys

EDGES_PER_PIECE = 16

# Rings with more rows than this are never collected into a single task.
LONG_RING_THRESHOLD = 100_000

# Maximum number of segments per edge. Edges that would exceed it use longer segments.
_MAX_RING_SEGMENTS = 256

_RING_MIN_LAT = (
    Box("min(lon)", "min(lat)", "max(lon)", "max(lat)").with_bulge().min_lat
    + " AS ring_min_lat"
)


def subdivide(
    points: DataFrame,
    edges_per_piece: int = EDGES_PER_PIECE,
    long_ring: int = LONG_RING_THRESHOLD,
) -> DataFrame:
    """Close and subdivide each ring with at least three distinct points. See ``operators.rings`` for the input schema."""
    points = points.dropna()
    long_ring_keys = find_hot_keys(points, RING_KEYS, long_ring)
    if long_ring_keys is None:
        return _add_bounding_boxes(_split_rings_single_task(points, edges_per_piece))
    short_rings, long_rings = split_by_hot_keys(points, long_ring_keys)
    return _add_bounding_boxes(
        _split_rings_single_task(short_rings, edges_per_piece).union(
            _split_rings_distributed(long_rings, edges_per_piece)
        )
    )


def extend_boxes_south(pieces: DataFrame) -> DataFrame:
    """Extend each piece's bounding box south to the minimum latitude of its ring.

    Used for ray casting: a point is inside a polygon if a ray cast north from it crosses the ring an odd number of
    times. Only pieces whose extended box contains the point can cross that ray.
    """
    return pieces.withColumn("min_lat", pieces["ring_min_lat"])


def split_large_pieces(pieces: DataFrame, extent: float) -> DataFrame:
    """Limit bounding boxes to about ``extent`` degrees so that long edges only join to nearby geometry.

    Larger pieces are exploded into edges. Each edge is repeated once per segment with that segment's bounding box.
    The edge itself is not split, which keeps intersection tests exact.
    """
    columns = [*RING_KEYS, "lons", "lats", *Box._fields]
    edges, edge, box = explode_edges(
        pieces.filter(f"{box_extent(Box.named(''))} > {extent}D")
    )
    segment_count = (
        f"least(greatest(ceil({box_extent(box)} / {extent}D), 1), {_MAX_RING_SEGMENTS})"
    )
    segments = edges.selectExpr("*", f"{segment_count} AS parts").selectExpr(
        "*", "explode(sequence(1, parts)) AS part"
    )
    segment = Edge(Point("from_lon", "from_lat"), Point("to_lon", "to_lat"))
    coordinates = [
        *edge.point_at("((part - 1) / parts)"),
        *edge.point_at("(part / parts)"),
    ]
    # Pad by about 0.1 mm to cover rounding error in the interpolated points.
    bounds = (
        f"{bound} {'-' if name.startswith('min') else '+'} 1e-9"
        for name, bound in segment.box()._asdict().items()
    )
    split_pieces = segments.select(
        "*",
        evaluate_once(
            **dict(zip([*segment.start, *segment.end], coordinates, strict=True))
        ),
    ).selectExpr(
        *RING_KEYS,
        *(f"array({start}, {end})" for start, end in zip(*edge, strict=True)),
        *bounds,
    )
    return (
        pieces.filter(f"{box_extent(Box.named(''))} <= {extent}D")
        .select(columns)
        .union(split_pieces)
    )


def box_extent(box: Box) -> str:
    """Return a SQL expression for the longer side of a bounding box, in degrees."""
    return f"greatest({box.max_lon} - {box.min_lon}, {box.max_lat} - {box.min_lat})"


def explode_edges(
    df: DataFrame, piece_prefix: str = "", edge_prefix: str = "edge"
) -> tuple[DataFrame, Edge, Box]:
    """Explode the piece whose columns start with ``piece_prefix`` into one row per edge.

    Also returns the edge and its bounding box, which reference new columns that start with ``edge_prefix``.
    """
    edge = Edge(
        Point(f"{edge_prefix}_lon1", f"{edge_prefix}_lat1"),
        Point(f"{edge_prefix}_lon2", f"{edge_prefix}_lat2"),
    )
    box = Box.named(f"{edge_prefix}_")
    edge_expr = Edge(
        *(
            Point(
                f"get({piece_prefix}lons, {index})", f"get({piece_prefix}lats, {index})"
            )
            for index in ("_end - 1", "_end")
        )
    )
    columns = zip(
        [*edge.start, *edge.end, *box],
        [*edge_expr.start, *edge_expr.end, *edge_expr.box()],
        strict=True,
    )
    indexed = df.selectExpr(
        "*", f"explode(sequence(1, size({piece_prefix}lons) - 1)) AS _end"
    )
    return indexed.select("*", evaluate_once(**dict(columns))).drop("_end"), edge, box


def _split_rings_single_task(points: DataFrame, edges_per_piece: int) -> DataFrame:
    rings = points.groupBy(*RING_KEYS).agg(
        F.expr("sort_array(collect_list(struct(sequence_num, lon, lat))) AS stops"),
        F.expr(_RING_MIN_LAT),
    )
    closed = rings.selectExpr(
        *RING_KEYS, "ring_min_lat", "array_append(stops, stops[0]) AS stops"
    )
    closed = closed.select(
        *RING_KEYS,
        "ring_min_lat",
        evaluate_once(ring="arrays_zip(stops.lon, stops.lat)"),
    )
    # The ring has at least three distinct points if any remain after removing the min and max.
    is_polygon = (
        "size(array_remove(array_remove(ring, array_min(ring)), array_max(ring))) > 0"
    )
    piece_starts = closed.filter(is_polygon).selectExpr(
        "*", f"explode(sequence(1, size(ring) - 1, {edges_per_piece})) AS start"
    )
    vertices = f"slice(ring, start, {edges_per_piece + 1})"
    return piece_starts.selectExpr(
        *RING_KEYS,
        f"{vertices}.lon AS lons",
        f"{vertices}.lat AS lats",
        "ring_min_lat",
        "start = 1 AS is_first",
    )


def _split_rings_distributed(points: DataFrame, edges_per_piece: int) -> DataFrame:
    numbered = number_rows(points, [*RING_KEYS, "sequence_num", "lon", "lat"], "n")
    rings = numbered.groupBy(*RING_KEYS).agg(
        F.expr("count(DISTINCT lon, lat) >= 3 AS is_polygon"),
        F.expr(_RING_MIN_LAT),
        F.min_by("lon", "n").alias("first_lon"),
        F.min_by("lat", "n").alias("first_lat"),
        F.expr(f"min(n) DIV {edges_per_piece} AS first_piece"),
        F.expr(f"max(n) DIV {edges_per_piece} AS last_piece"),
    )
    # A point on the boundary between two pieces belongs to both.
    piece_points = numbered.selectExpr(
        "*",
        f"explode(sequence((n - 1) DIV {edges_per_piece}, n DIV {edges_per_piece})) AS piece",
    )
    pieces = piece_points.groupBy(*RING_KEYS, "piece").agg(
        F.expr("sort_array(collect_list(struct(n, lon, lat))) AS run")
    )
    return lookup_join(pieces, rings.filter("is_polygon"), RING_KEYS).selectExpr(
        *RING_KEYS,
        "IF(piece = last_piece, array_append(run.lon, first_lon), run.lon) AS lons",
        "IF(piece = last_piece, array_append(run.lat, first_lat), run.lat) AS lats",
        "ring_min_lat",
        "piece = first_piece AS is_first",
    )


def _add_bounding_boxes(pieces: DataFrame) -> DataFrame:
    """Add bounding boxes and drop degenerate single-point pieces, except for the first piece of each ring."""
    bounds = evaluate_once(
        west="array_min(lons)",
        south="array_min(lats)",
        east="array_max(lons)",
        north="array_max(lats)",
    )
    box = Box("west", "south", "east", "north").with_bulge()
    crosses_antimeridian = "east - west > 180 AND array_max(transform(lons, (lon, index) -> abs(lon - get(lons, index - 1)))) > 180"
    box = box._replace(
        min_lon=f"IF({crosses_antimeridian}, raise_error('a ring crosses the 180th meridian: ' || name), west)"
    )
    valid_pieces = pieces.select("*", bounds).filter(
        "is_first OR west < east OR south < north"
    )
    return valid_pieces.selectExpr(
        *pieces.columns,
        *(f"{bound} AS {name}" for name, bound in box._asdict().items()),
    )

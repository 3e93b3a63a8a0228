"""Estimate the fraction of each shape's area that other shapes overlap, using meridians as scanlines.

Lengths along a meridian are exact, even for overlapping landmasses and self-intersecting rings. A first pass splits
each shape into slabs between the longitudes of its vertices to compute its area and how that area is distributed.

With evenly spaced meridians, the midpoint rule's error is at most half the spacing times the total vertical variation
of the boundaries involved. Each shape uses the spacing at which that bound meets the tolerance, so simple shapes are
cheap. Slivers and very jagged shapes would need too many meridians, so they use stratified sampling instead: meridians
are allocated in proportion to slab area, each at a random position within its strip. By Hoeffding's inequality, a
fixed sample size meets the tolerance regardless of the boundaries. Heights are sines of latitude, which gives an
equal-area projection.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywharf.functions.sphere import Box, Edge
from tallywharf.operators.box_join import overlap_join
from tallywharf.operators.pieces import explode_edges, extend_boxes_south
from tallywharf.operators.skew import (
    find_hot_keys,
    lookup_join,
    materialized_lookup_join,
    split_by_hot_keys,
)
from tallywharf.operators.timeline import Timeline
from tallywharf.scratch import Materializer, materialize, scratch_workspace
from tallywharf.session import get_shuffle_parallelism

# Meridians are assigned to tasks in bands of at most this many, so a band's bitmask fits in one long.
_LINES_PER_BAND = 64

# Each task sorts the crossings of its bands. For simple boundaries, this many bands take about 100 MB.
_BANDS_PER_TASK = 4096

# For shapes with at most this many pieces, every piece is compared with each of the shape's bands.
_SMALL_SHAPE_PIECE_LIMIT = 64

# Upper bound on the probability that the error of a randomly sampled share exceeds the tolerance.
_FAILURE_PROBABILITY = 1e-4

# Shares and heights below these thresholds are floating-point noise from disjoint or zero-area shapes.
_NOISE_THRESHOLD = 1e-6
_FLATNESS_TOLERANCE = 1e-14


def compute_overlap_shares(
    shapes: DataFrame, covers: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Return ``shape``, ``cover`` and ``share`` for each overlapping pair of names from ``shapes`` and ``covers``.

    Both inputs are materialized tables from ``operators.pieces``. ``share`` is the fraction of the shape's area that
    the cover overlaps, accurate to within ``tolerance``; smaller overlaps may be missed.
    """
    with scratch_workspace(shapes.sparkSession, "overlap-shares") as checkpoint:
        slabs = checkpoint(
            _measure_slabs(checkpoint(_build_slab_bands(shapes), "slab-bands"), shapes),
            "slabs",
        )
        bands = checkpoint(
            _build_bands(slabs, shapes, covers, tolerance, checkpoint), "bands"
        )
        pieces = (
            _join_shape_pieces(bands, shapes)
            .union(_join_cover_pieces(bands, covers))
            .union(_join_northern_covers(bands, covers))
        )
        areas = _compute_intersection_areas(
            _compute_crossings(*_partition_edges_by_band(pieces, bands.count()))
        )
        shape_area = F.max(F.when(areas["own"], areas["area"])).over(
            Window.partitionBy("shape")
        )
        shares = areas.withColumn("whole", shape_area).filter(
            f"NOT own AND whole > 0 AND area > whole * {_NOISE_THRESHOLD}"
        )
        return materialize(
            shares.selectExpr(
                "shape", "name AS cover", "least(area / whole, 1) AS share"
            ),
            "shares",
        )


def _build_slab_bands(shapes: DataFrame) -> DataFrame:
    """Group adjacent slabs into bands. ``cuts`` holds the slab boundaries: the longitudes of the shape's vertices."""
    vertex_lons = shapes.selectExpr("name AS shape", "explode(lons) AS west").distinct()
    timeline = Timeline(vertex_lons, ["shape"], ["west"])
    slabs = timeline.next_values(
        timeline.rows, ["shape"], {"east": F.col("west")}
    ).filter("east IS NOT NULL")
    bands = slabs.groupBy("shape", F.expr(f"_step DIV {_LINES_PER_BAND // 2}"))
    bands = bands.agg(
        F.expr("array_append(sort_array(collect_list(west)), max(east)) AS cuts")
    )
    return bands.selectExpr(
        "shape",
        "cuts",
        "cuts[0] AS min_lon",
        "element_at(cuts, -1) AS max_lon",
        "-90D AS min_lat",
    )


def _measure_slabs(bands: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute the ``area`` of each non-empty slab (``min_lon`` to ``max_lon``) per ``name``, using two meridians."""
    edges, edge, box = _partition_edges_by_band(
        _join_shape_pieces(bands, shapes), bands.count()
    )
    first_slab = f"array_position(cuts, greatest({box.min_lon}, min_lon))"
    last_slab = f"array_position(cuts, least({box.max_lon}, max_lon)) - 1"
    edges = edges.filter(f"{first_slab} <= {last_slab}").selectExpr(
        "*", f"explode(sequence({first_slab}, {last_slab})) AS slab"
    )
    slab_exprs = {
        "min_lon": "cuts[slab - 1]",
        "max_lon": "cuts[slab]",
        "lines": "2L",
        "drawn": "false",
    }
    edges = edges.withColumns({name: F.expr(expr) for name, expr in slab_exprs.items()})
    areas = _compute_intersection_areas(
        _compute_crossings(edges, edge, box), "band", "min_lon", "max_lon"
    )
    return areas.filter(f"area > {_FLATNESS_TOLERANCE} * (max_lon - min_lon)").select(
        "name", "min_lon", "max_lon", "area"
    )


def _build_bands(
    slabs: DataFrame,
    shapes: DataFrame,
    covers: DataFrame,
    tolerance: float,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each band's ``shape``, meridian count (``lines``), random sampling flag (``drawn``) and bounding box."""
    edges, _, box = explode_edges(shapes)
    bbox_aggs = [F.expr(f"{bound[:3]}({bound}) AS {bound}") for bound in Box._fields]
    rings = edges.groupBy("name", "landmass").agg(
        *bbox_aggs,
        F.expr(f"sum({_sin_lat_diff_sql(box.min_lat, box.max_lat)}) AS rise"),
    )
    rings = checkpoint(rings, "rings")

    edges, _, box = explode_edges(overlap_join(rings, covers), "b.")
    rise = _sin_lat_diff_sql(
        f"greatest({box.min_lat}, a.min_lat)", f"least({box.max_lat}, a.max_lat)"
    )
    edges_by_cover = edges.filter(box.meets(Box.named("a."))).groupBy(
        "a.name", F.expr("b.name AS cover")
    )
    boundary_stats = rings.unionByName(
        edges_by_cover.agg(F.expr(f"sum({rise}) AS border_rise")),
        allowMissingColumns=True,
    )
    num_samples = math.ceil(2 * math.log(2 / _FAILURE_PROBABILITY) / tolerance**2)
    spacing = f"try_divide({2 * tolerance} * sum(area), sum(rise) + zeroifnull(max(border_rise)))"
    sampling_plans = (
        boundary_stats.unionByName(
            slabs.select("name", "area"), allowMissingColumns=True
        )
        .groupBy("name")
        .agg(
            F.expr(f"{spacing} AS spacing"),
            F.expr(f"sum(max_lon - min_lon) > {num_samples} * {spacing} AS drawn"),
            F.sum("area").alias("whole"),
            F.min("min_lat").alias("south"),
            F.max("max_lat").alias("north"),
        )
    )
    sampling_plans = checkpoint(sampling_plans, "plans")
    uniform_bands = _build_uniform_bands(
        lookup_join(rings, sampling_plans.filter("NOT drawn"), ["name"])
    )
    return uniform_bands.union(
        _sample_bands(
            materialized_lookup_join(slabs, sampling_plans.filter("drawn"), ["name"]),
            num_samples,
        )
    )


def _build_uniform_bands(rings: DataFrame) -> DataFrame:
    first_band, last_band = (
        f"floor({lon} / spacing / {_LINES_PER_BAND})" for lon in ("min_lon", "max_lon")
    )
    bands = rings.selectExpr(
        "*", f"explode(sequence({first_band}, {last_band})) AS band"
    ).groupBy("name", "spacing", "band")
    return bands.agg(
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat")
    ).selectExpr(
        "name AS shape",
        f"{_LINES_PER_BAND}L AS lines",
        "false AS drawn",
        f"band * {_LINES_PER_BAND} * spacing AS min_lon",
        f"(band + 1) * {_LINES_PER_BAND} * spacing AS max_lon",
        "min_lat",
        "max_lat",
    )


def _sample_bands(slabs: DataFrame, num_samples: int) -> DataFrame:
    strips = slabs.withColumn("strips", F.expr(f"ceil({num_samples} * area / whole)"))
    lon_at = "min_lon + (max_lon - min_lon) * {} / strips".format
    return strips.selectExpr(
        "*", f"explode(sequence(0, strips - 1, {_LINES_PER_BAND})) AS first"
    ).selectExpr(
        "name",
        f"least({_LINES_PER_BAND}, strips - first)",
        "drawn",
        lon_at("first"),
        lon_at(f"least(first + {_LINES_PER_BAND}, strips)"),
        "south",
        "north",
    )


def _partition_edges_by_band(
    pieces: DataFrame, band_count: int
) -> tuple[DataFrame, Edge, Box]:
    """Repartition joined band-piece rows by ``band`` and explode them into the edges that extend into each band.

    This shuffles the pieces rather than their far more numerous crossings. Downstream windows reuse the partitioning,
    but only because the key is an integer: Spark normalizes floating-point window keys, which forces another shuffle.
    """
    num_partitions = max(
        get_shuffle_parallelism(pieces.sparkSession),
        math.ceil(band_count / _BANDS_PER_TASK),
    )
    partitioned_df = pieces.withColumn(
        "band", F.xxhash64("shape", "min_lon")
    ).repartition(num_partitions, "band")
    edges, edge, box = explode_edges(partitioned_df)
    overlaps_band = f"{box.min_lon} <= max_lon AND {box.max_lon} > min_lon AND {box.max_lat} >= min_lat"
    return edges.filter(overlaps_band), edge, box


def _compute_crossings(edges: DataFrame, edge: Edge, box: Box) -> DataFrame:
    """Compute the ``height`` at which each meridian (``line``) of a band crosses the edges joined to that band.

    A cover's crossings are complete within the shape's latitude range. Further north, only their parity is preserved.
    """
    edges = _with_spacing(edges)
    first_line = f"greatest({_strip_index_sql(box.min_lon)}, 0)"
    last_line = f"least({_strip_index_sql(box.max_lon)}, lines - 1)"
    lines = edges.filter(f"{first_line} <= {last_line}").selectExpr(
        "*", f"explode(sequence({first_line}, {last_line})) AS line"
    )
    crosses_edge = (
        f"IF(entered IS NULL, {edge.spans('lon')}, getbit(entered, int(line)) = 1)"
    )
    lines = lines.withColumn("lon", F.expr(_meridian_lon_sql("line"))).filter(
        crosses_edge
    )
    height = (
        f"IF(entered IS NULL, sin(atan({edge.tan_latitude_at('lon')})), 1) AS height"
    )
    return lines.selectExpr(
        "band",
        "line",
        "shape",
        "min_lon",
        "max_lon",
        "spacing",
        "own",
        "name",
        "landmass",
        height,
    )


def _join_shape_pieces(bands: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each band to the pieces of its ``own`` shape that overlap it in longitude.

    Only shapes with many pieces use the grid-based ``overlap_join``, which shuffles several copies of each row.
    """
    columns = [
        "-90D AS min_lat" if name == "min_lat" else f"a.{name}"
        for name in bands.columns
    ]
    columns += [
        "true AS own",
        "b.name",
        "landmass",
        "lons",
        "lats",
        "bigint(NULL) AS entered",
    ]

    def join_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        join_condition = F.expr(
            "a.name = b.name AND a.min_lon <= b.max_lon AND b.min_lon <= a.max_lon"
        )
        return (
            left.alias("a").join(right.alias("b"), join_condition).selectExpr(*columns)
        )

    keyed_bands = bands.withColumn("name", bands["shape"])
    hot_keys = find_hot_keys(shapes, ["name"], _SMALL_SHAPE_PIECE_LIMIT)
    if hot_keys is None:
        return join_by_name(keyed_bands, shapes)
    regular_dfs, hot_dfs = zip(
        split_by_hot_keys(keyed_bands, hot_keys),
        split_by_hot_keys(shapes, hot_keys),
        strict=True,
    )
    zero_lat_bounds = dict.fromkeys(("min_lat", "max_lat"), F.lit(0.0))
    pairs = overlap_join(
        *(df.withColumns(zero_lat_bounds) for df in hot_dfs), on=["name"]
    )
    return join_by_name(*regular_dfs).union(pairs.selectExpr(*columns))


def _join_cover_pieces(bands: DataFrame, covers: DataFrame) -> DataFrame:
    """Join each band to the cover pieces whose bounding boxes overlap it."""
    columns = (f"a.{name}" for name in bands.columns)
    return overlap_join(bands, covers).selectExpr(
        *columns, "false", "name", "landmass", "lons", "lats", "NULL"
    )


def _join_northern_covers(bands: DataFrame, covers: DataFrame) -> DataFrame:
    """Join each band to one synthetic piece at the pole per cover ring, representing its pieces fully north of the band.

    Those pieces only determine which meridians have ``entered`` the ring (an odd number of crossings), and the chords
    between their endpoints give the same parity. This takes one bit per meridian, however long the northern boundary is.
    """
    endpoints = "lons[0], element_at(lons, -1)"
    extent = (
        f"least({endpoints}) AS min_lon",
        f"greatest({endpoints}) AS max_lon",
        "min_lat AS max_lat",
    )
    chords = covers.selectExpr("name", "landmass", "ring_min_lat", *extent)
    pairs = overlap_join(
        bands.withColumn("min_lat", bands["max_lat"]),
        extend_boxes_south(chords),
        square_cells=False,
    )
    pairs = pairs.filter("b.max_lat > a.max_lat").selectExpr(
        *(f"a.{name}" for name in bands.columns),
        "name",
        "landmass",
        "b.min_lon AS west",
        "b.max_lon AS east",
    )

    def bitmask_east_of(lon: str) -> str:
        line_index = f"least(greatest({_strip_index_sql(lon)}, 0), lines - 1)"
        return f"shiftleft(IF({_meridian_lon_sql(line_index)} < {lon}, -2L, -1L), int({line_index}))"

    rings = _with_spacing(pairs).groupBy(*bands.columns, "name", "landmass")
    rings = rings.agg(
        F.expr(
            f"bit_xor({bitmask_east_of('west')} ^ {bitmask_east_of('east')}) AS entered"
        )
    ).filter("entered <> 0")
    polar_coords = ("array(min_lon, max_lon)", "array(90D, 90D)")
    return rings.selectExpr(
        *bands.columns, "false", "name", "landmass", *polar_coords, "entered"
    )


def _compute_intersection_areas(crossings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each shape's own ``area`` and the area of its intersection with each cover."""

    def window_sql(direction: str, *keys: str) -> str:
        partition_cols = ", ".join(["band", "line", "shape", "min_lon", *keys])
        return f"OVER (PARTITION BY {partition_cols} ORDER BY height {direction} ROWS UNBOUNDED PRECEDING)"

    # From north to south, crossings alternately enter and exit a ring. A geometry is entered with its first ring.
    row_number = f"row_number() {window_sql('DESC', 'own', 'name', 'landmass')}"
    steps = crossings.selectExpr("*", f"IF({row_number} % 2 = 1, 1, -1) AS step")
    depths = steps.selectExpr(
        "*", f"sum(step) {window_sql('DESC', 'own', 'name')} AS depth"
    )
    boundaries = depths.selectExpr(
        "*", "int(depth > 0) - int(depth - step > 0) AS enters"
    ).filter("enters <> 0")
    # The intersection length is the shape's length south of each entry minus its length south of each exit.
    signed_height_sum, inside_flag = (
        f"sum(IF(own, {term}, 0)) {window_sql('ASC')}"
        for term in ("enters * height", "enters")
    )
    lengths = boundaries.selectExpr(
        "*", f"{signed_height_sum} - height * {inside_flag} AS length_south"
    )
    return lengths.groupBy("shape", *group_cols, "own", "name").agg(
        F.expr("sum(enters * length_south * spacing) AS area")
    )


def _with_spacing(bands: DataFrame) -> DataFrame:
    return bands.withColumn("spacing", F.expr("(max_lon - min_lon) / lines"))


def _strip_index_sql(lon: str) -> str:
    return f"floor(({lon} - min_lon) / spacing)"


def _meridian_lon_sql(line_index: str) -> str:
    return f"min_lon + ({line_index} + 0.5D + IF(drawn, xxhash64(min_lon, {line_index}) / pow(2, 64), 0)) * spacing"


def _sin_lat_diff_sql(south: str, north: str) -> str:
    return f"sin(radians(least({north}, 90))) - sin(radians(greatest({south}, -90)))"

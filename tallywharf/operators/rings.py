"""Build lines and polygons from boundary points.

``points`` has the columns ``layer``, ``name``, ``landmass``, ``sequence_num``, ``lon`` and ``lat``. The first three are
the ring key and the last three define vertex order. Rows with nulls are dropped and duplicate rows are removed.

Each line or polygon is a single value and must fit in one row; ``operators.pieces`` has no such limit. Long rings are
still sorted and formatted in parallel, section by section, and only concatenated at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.wkt import as_linestring, format_points

RING_KEYS = ("layer", "name", "landmass")

_SEQUENCE_BUCKET_SIZE = 4096


def lines(points: DataFrame) -> DataFrame:
    """Return one row per ring with its ordered ``vertices`` and ``is_polygon`` (at least three distinct vertices)."""
    rings = _collect_section_vertices(points).groupBy(*RING_KEYS)
    rings = rings.agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(section, vertices))).vertices) AS vertices"
        ),
        F.expr("min(array_min(vertices)) AS least"),
        F.expr("max(array_max(vertices)) AS greatest"),
    )
    return rings.selectExpr(
        *RING_KEYS,
        "vertices",
        "exists(vertices, at -> at <> least AND at <> greatest) AS is_polygon",
    )


def build_linestrings(points: DataFrame, decimals: int | None = 6) -> DataFrame:
    """Return one row per ring with its ``point_count`` and ``wkt`` linestring. Open rings are left open."""
    sections = _collect_section_vertices(points).withColumn(
        "text", format_points("vertices", decimals)
    )
    wkt = as_linestring(F.expr("listagg(text, ',') WITHIN GROUP (ORDER BY section)"))
    return sections.groupBy(*RING_KEYS).agg(
        F.sum(F.size("vertices")).alias("point_count"), wkt.alias("wkt")
    )


def close_rings(rings: DataFrame) -> DataFrame:
    """Convert each polygon in the output of ``lines`` to a closed ``ring`` with its min and max coordinates."""
    polygons = rings.filter("is_polygon").selectExpr(
        "*", "vertices[0] <> element_at(vertices, -1) AS was_open"
    )
    return polygons.selectExpr(
        *RING_KEYS,
        "was_open",
        "IF(was_open, array_append(vertices, vertices[0]), vertices) AS ring",
        *(
            f"array_{bound}(vertices.{axis}) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in ("lon", "lat")
        ),
    )


def validate_rings(points: DataFrame) -> DataFrame:
    """Count each ring's points, distinct points and tied sequence numbers; set ``status`` to too_short, closed or open."""
    valid_points = points.dropna()
    sequence_counts = (
        valid_points.distinct().groupBy(*RING_KEYS, "sequence_num").count()
    )
    sequence_stats = sequence_counts.groupBy(*RING_KEYS).agg(
        F.sum("count").alias("point_count"),
        F.expr("count_if(count > 1) AS tied_numbers"),
    )
    vertices = valid_points.groupBy(*RING_KEYS, "lon", "lat").agg(
        F.min("sequence_num").alias("first"), F.max("sequence_num").alias("last")
    )
    vertex_stats = vertices.withColumn("at", F.struct("lon", "lat")).groupBy(*RING_KEYS)
    vertex_stats = vertex_stats.agg(
        F.count("*").alias("distinct_points"),
        F.expr("min(struct(first, at)).at = max(struct(last, at)).at AS is_closed"),
    )
    status = "CASE WHEN distinct_points < 3 THEN 'too_short' WHEN is_closed THEN 'closed' ELSE 'open' END AS status"
    rings = sequence_stats.join(vertex_stats, list(RING_KEYS))
    return rings.selectExpr(
        *RING_KEYS, "point_count", "distinct_points", "tied_numbers", status
    )


def find_dropped_rings(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return the ring keys in ``points`` that are missing from ``polygons`` because they have too few valid points."""
    return (
        points.select(*RING_KEYS)
        .dropna()
        .distinct()
        .join(polygons.select(*RING_KEYS).distinct(), list(RING_KEYS), "left_anti")
    )


def _collect_section_vertices(points: DataFrame) -> DataFrame:
    """Collect sorted, deduplicated ``vertices`` per ring and ``section`` (a bucket of sequence numbers)."""
    sections = points.dropna().groupBy(
        *RING_KEYS, F.expr(f"sequence_num DIV {_SEQUENCE_BUCKET_SIZE} AS section")
    )
    sections = sections.agg(
        F.expr("sort_array(collect_set(struct(sequence_num, lon, lat))) AS stops")
    )
    # collect_set treats 0.0 and -0.0 as distinct, but sorting and comparison treat them as equal.
    deduplicated = "filter(stops, (stop, index) -> NOT stop <=> get(stops, index - 1))"
    vertices = f"transform({deduplicated}, stop -> struct(stop.lon AS lon, stop.lat AS lat)) AS vertices"
    return sections.selectExpr(*RING_KEYS, "section", vertices)

"""Build region and constituency boundary lines and polygons from points, and compute polygon overlaps."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.wkt import parse_linestring
from tallywharf.operators.graph import connected_components
from tallywharf.operators.overlap_shares import compute_overlap_shares
from tallywharf.operators.pieces import subdivide
from tallywharf.operators.rings import (
    validate_rings,
    close_rings,
    build_linestrings,
    lines,
    find_dropped_rings,
)
from tallywharf.operators.skew import lookup_join
from tallywharf.operators.spatial_join import (
    find_intersecting_rings,
    find_neighbour_pairs,
)
from tallywharf.scratch import materialize
from tallywharf.session import run_concurrently
from tallywharf.sources.csv_files import read_exports
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import SCHEMAS, read_table

# The shape name column in each layer's "<layer>_points" table.
NAME_COLUMNS = {"region": "nation_or_region_name", "constituency": "constituency_name"}


class OverlapReport(NamedTuple):
    """Constituency counts per region, and the rings dropped for having too few points."""

    counts: DataFrame
    left_out: DataFrame


def normalize_points(df: DataFrame, layer: str) -> DataFrame:
    """Project a layer's table onto the schema that the ring operators expect."""
    ring_keys = (f"'{layer}' AS layer", f"{NAME_COLUMNS[layer]} AS name", "landmass")
    return df.selectExpr(
        *ring_keys, "sequence_num", "longitude AS lon", "latitude AS lat"
    )


def write_polygons(points: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with one closed polygon per ring. Rings with too few points go to companion ``left_out``."""
    polygons = create_table_as(close_rings(lines(points)), target)
    target.companion("left_out").replace(find_dropped_rings(points, polygons))
    return polygons


def parse_linestrings(df: DataFrame, wkt_column: str) -> DataFrame:
    """Replace a WKT column with ``is_line``, ``is_closed`` and ``vertices``. Invalid WKT is flagged, not rejected."""
    other_columns = [name for name in df.columns if name != wkt_column]
    return df.select(
        *other_columns, parse_linestring(wkt_column).alias("vertices")
    ).select(
        *other_columns,
        F.isnotnull("vertices").alias("is_line"),
        F.expr("vertices[0] = element_at(vertices, -1) AS is_closed"),
        "vertices",
    )


def count_overlaps(
    spark: SparkSession,
    region_csv: str,
    constituency_csv: str,
    output_dir: str,
    multi_line: bool = False,
) -> OverlapReport:
    """Count the constituencies intersecting each region, in descending order, from two CSV exports of boundary points.

    Overwrites three tables per layer in ``output_dir``: ``<layer>_points``, ``<layer>_polygons``, which holds the
    subdivided polygons, and ``<layer>_left_out``.
    """

    def load_layer(layer: str, path: str) -> tuple[DataFrame, DataFrame]:
        export = read_exports(spark, [path], SCHEMAS[f"{layer}_points"], multi_line)
        points = normalize_points(
            create_table_as(export, Table(spark, f"{output_dir}/{layer}_points")), layer
        )
        pieces = create_table_as(
            subdivide(points), Table(spark, f"{output_dir}/{layer}_polygons")
        )
        return pieces, create_table_as(
            find_dropped_rings(points, pieces),
            Table(spark, f"{output_dir}/{layer}_left_out"),
        )

    layers = run_concurrently(
        spark,
        lambda: load_layer("region", region_csv),
        lambda: load_layer("constituency", constituency_csv),
    )
    (regions, constituencies), dropped_rings = zip(*layers, strict=True)
    counts = (
        _region_constituency_pairs(regions, constituencies)
        .groupBy("nation_or_region_name")
        .agg(F.count_distinct("constituency_name").alias("intersecting_constituencies"))
        .orderBy(F.desc("intersecting_constituencies"), "nation_or_region_name")
    )
    return OverlapReport(counts, DataFrame.union(*dropped_rings))


def find_connected_groups(points: DataFrame) -> DataFrame:
    """Group shapes connected by shared points, returning each ``name`` with its ``group_name`` and ``group_size``."""
    vertices = points.dropna().select("name", "lon", "lat")
    # Linking each shape at a point to the minimum name there yields the same components as linking all pairs.
    hubs = (
        vertices.groupBy("lon", "lat")
        .agg(F.min("name").alias("hub"), F.max("name").alias("last"))
        .filter("hub < last")
    )
    components = connected_components(
        lookup_join(vertices, hubs, ["lon", "lat"]).select("name", "hub")
    )
    group_sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    members = lookup_join(components, group_sizes, ["component"]).withColumnRenamed(
        "node", "name"
    )
    shapes = vertices.select("name").distinct().join(members, "name", "left")
    return shapes.selectExpr(
        "name",
        "coalesce(component, name) AS group_name",
        "coalesce(group_size, 1) AS group_size",
    )


def read_layer_points(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """Read and normalize the boundary points of one layer."""
    return normalize_points(read_table(spark, data_dir, f"{layer}_points"), layer)


def points_to_linestrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each landmass's points to a WKT linestring with six decimal places, without closing open rings."""
    return build_linestrings(_read_all_points(spark, data_dir))


def validate_boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which boundary lines can form polygons without modification."""
    return validate_rings(_read_all_points(spark, data_dir))


def build_closed_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of both layers' polygons, closing any open rings."""
    return write_polygons(
        _read_all_points(spark, data_dir), Table.temporary(spark, "polygons")
    )


def intersecting_landmass_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of a region landmass and a constituency landmass that intersect."""
    return _region_constituency_pairs(*_load_layer_pieces(spark, data_dir))


def constituency_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions that each constituency intersects, including constituencies that intersect none."""
    regions, constituencies = _load_layer_pieces(spark, data_dir)
    pairs = _region_constituency_pairs(regions, constituencies).select(
        "constituency_name", "nation_or_region_name"
    )
    coverage = pairs.union(constituencies.selectExpr("name", "NULL")).groupBy(
        "constituency_name"
    )
    coverage = coverage.agg(
        F.sort_array(F.collect_set("nation_or_region_name")).alias("regions")
    )
    return coverage.selectExpr(
        "constituency_name", "bigint(size(regions)) AS region_count", "regions"
    )


def constituency_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of constituencies that touch or overlap."""
    pieces = materialize(
        subdivide(read_layer_points(spark, data_dir, "constituency")), "pieces"
    )
    return find_neighbour_pairs(pieces).toDF("constituency_a", "constituency_b")


def connected_constituency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component that each constituency belongs to."""
    groups = find_connected_groups(read_layer_points(spark, data_dir, "constituency"))
    return groups.withColumnRenamed("name", "constituency_name")


def approx_overlap_shares(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Estimate the fraction of each constituency in each region, to distinguish real overlaps from shared borders."""
    regions, constituencies = _load_layer_pieces(spark, data_dir)
    shares = compute_overlap_shares(constituencies, regions, tolerance)
    return shares.toDF("constituency_name", "nation_or_region_name", "share")


def _read_all_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_layer_points(spark, data_dir, "region").union(
        read_layer_points(spark, data_dir, "constituency")
    )


def _load_layer_pieces(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pieces = materialize(subdivide(_read_all_points(spark, data_dir)), "pieces")
    return pieces.filter("layer = 'region'"), pieces.filter("layer = 'constituency'")


def _region_constituency_pairs(
    regions: DataFrame, constituencies: DataFrame
) -> DataFrame:
    columns = (
        "nation_or_region_name",
        "region_landmass",
        "constituency_name",
        "constituency_landmass",
    )
    return find_intersecting_rings(regions, constituencies).toDF(*columns)

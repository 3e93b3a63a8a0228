"""Tests for linestrings, polygons and spatial joins, using hand-built shapes and brute-force references."""

import itertools
import random

import pytest

from tallywharf.operators.box_join import overlap_join
from tallywharf.operators.overlap_shares import compute_overlap_shares
from tallywharf.operators.pieces import split_large_pieces, subdivide
from tallywharf.operators.rings import validate_rings, build_linestrings, lines
from tallywharf.operators.spatial_join import (
    find_intersecting_rings,
    find_neighbour_pairs,
)
from tallywharf.plans.boundaries import (
    find_connected_groups,
    count_overlaps,
    parse_linestrings,
    write_polygons,
)
from tallywharf.scratch import materialize
from tests import planar
from tests.support import to_multiset, make_df, write_files

POINT_SCHEMA = "layer string, name string, landmass bigint, sequence_num bigint, lon double, lat double"


def make_points_df(spark, shapes):
    """Build a points DataFrame from a name-to-rings mapping, in random order and with some duplicate rows."""
    rows = [
        ("layer", name, landmass, 10 * index, lon, lat)
        for name, rings in shapes.items()
        for landmass, ring in enumerate(rings)
        for index, (lon, lat) in enumerate(ring)
    ]
    rows += rows[::7]
    random.Random(0).shuffle(rows)
    return make_df(spark, rows, POINT_SCHEMA)


def subdivide_shapes(spark, shapes, **options):
    return materialize(subdivide(make_points_df(spark, shapes), **options), "pieces")


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north)]


def random_shapes(seed, count, radii):
    rng = random.Random(seed)

    def make_ring():
        vertices = planar.random_ring(
            rng,
            rng.uniform(-25, 25),
            rng.uniform(-10, 50),
            rng.choice(radii),
            rng.randrange(3, 40),
        )
        # Shuffle the vertices of some rings to make them self-intersect.
        return rng.sample(vertices, len(vertices)) if rng.random() < 0.1 else vertices

    return {
        f"shape {index}": [make_ring() for _ in range(rng.randrange(1, 3))]
        for index in range(count)
    }


EDGE_CASE_RINGS = [
    *(
        ("l", "open", 0, sequence_num, lon, lat)
        for sequence_num, lon, lat in [
            (7, 0.0, 1.0),
            (1, 0.0, 0.0),
            (1, -0.0, 0.0),
            (7, -1.0, 5.0),
        ]
    ),
    *(
        ("l", "closed", 0, sequence_num, lon, lat)
        for sequence_num, (lon, lat) in enumerate(
            [(10, 10), (20, 10), (15, 20), (10, 10)]
        )
    ),
    *(
        ("l", "short", 0, sequence_num, lon, 0.0)
        for sequence_num, lon in enumerate([1.0, 2.0, 1.0, None])
    ),
    ("l", "unusable", 0, None, 1.0, 1.0),
    ("l", None, 0, 0, 1.0, 1.0),
]


def test_validate_rings_classifies_open_closed_and_short_rings(spark):
    assert to_multiset(
        validate_rings(make_df(spark, EDGE_CASE_RINGS * 2, POINT_SCHEMA)).drop(
            "layer", "landmass"
        )
    ) == to_multiset(
        [
            ("open", 3, 3, 1, "open"),
            ("closed", 4, 3, 0, "closed"),
            ("short", 3, 2, 0, "too_short"),
        ]
    )


def test_write_polygons_closes_open_rings_and_reports_rejected_rings(spark, new_table):
    target = new_table()
    polygons_df = write_polygons(
        make_df(spark, EDGE_CASE_RINGS * 2, POINT_SCHEMA), target
    )
    assert to_multiset(polygons_df.drop("layer", "landmass")) == to_multiset(
        [
            ("open", True, [(0, 0), (-1, 5), (0, 1), (0, 0)], -1, 0, 0, 5),
            ("closed", False, [(10, 10), (20, 10), (15, 20), (10, 10)], 10, 10, 20, 20),
        ]
    )
    assert to_multiset(
        target.companion("left_out").read().select("name")
    ) == to_multiset([("short",), ("unusable",)])


def test_wkt_uses_six_fixed_decimals_or_round_trips_at_full_precision(spark):
    ring = [(-0.5, 10.0), (1e-4, -4e-7), (0.0078125, -0.0078125), (-180.0, 1 / 3)]
    points_df = make_points_df(spark, {"a": [ring]})
    assert build_linestrings(points_df).first().wkt == (
        "LINESTRING(-0.500000 10.000000,0.000100 0.000000,0.007813 -0.007813,-180.000000 0.333333)"
    )
    assert to_multiset(
        parse_linestrings(build_linestrings(points_df, None).select("wkt"), "wkt")
    ) == to_multiset([(True, False, ring)])


def test_long_ring_preserves_vertex_order_across_chunks(spark):
    ring = planar.random_ring(random.Random(9), 0, 0, 1, corners=6000)
    points_df = make_points_df(spark, {"a": [ring]})
    assert to_multiset(lines(points_df).select("vertices")) == to_multiset([(ring,)])
    assert to_multiset(
        parse_linestrings(build_linestrings(points_df, None), "wkt").select("vertices")
    ) == to_multiset([(ring,)])


def test_malformed_wkt_is_flagged(spark):
    # Synthetic examples of malformed WKT.
    invalid_wkts = [
        None,
        "",
        "LINESTRING(1 2)",
        "LINESTRING(1 2,3)",
        "LINESTRING(1 2,3 4 5)",
        "LINESTRING(1 2,NaN 4d)",
        "LINESTRING(1 2,3 4,)",
        "POINT(1 2,3 4)",
        "LINESTRING(1 2,3 91)",
    ]
    valid_wkt = " linestring ( 1 2,  -.5e1 4, 1.0 +2 ) "
    parsed_df = parse_linestrings(
        make_df(
            spark,
            [(wkt, wkt) for wkt in [valid_wkt, *invalid_wkts]],
            "id string, wkt string",
        ),
        "wkt",
    )
    assert to_multiset(parsed_df) == to_multiset(
        [
            (valid_wkt, True, True, [(1, 2), (-5, 4), (1, 2)]),
            *((wkt, False, None, None) for wkt in invalid_wkts),
        ]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"square_cells": False}, {"tile_side": 3}],
    ids=["square", "oblong", "tiled"],
)
def test_box_join_finds_each_overlap_once(spark, options):
    rng = random.Random(1)

    def random_box(box_id):
        lon = rng.randrange(-40, 40) / 4
        lat = rng.randrange(-40, 40) / 4
        width, height = rng.choices([0, 1e-5, 0.25, 1, 3.3, 16, 70], k=2)
        return box_id, lon, lon + width, lat, lat + height

    left, right = ([random_box(box_id) for box_id in range(150)] for _ in range(2))
    schema = "id int, min_lon double, max_lon double, min_lat double, max_lat double"
    pairs_df = overlap_join(
        make_df(spark, left, schema), make_df(spark, right, schema), **options
    )
    assert to_multiset(pairs_df.select("a.id", "b.id")) == to_multiset(
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] <= b[2] and b[1] <= a[2] and a[3] <= b[4] and b[3] <= a[4]
    )


def test_split_long_edge_matches_only_nearby_boxes(spark):
    diagonal_df = split_large_pieces(
        subdivide_shapes(spark, {"long": [[(0, 0), (20, 20), (20, 20.01)]]}), extent=1
    )
    squares = {
        f"{lon} {lat}": [box(lon, lat, lon + 0.5, lat + 0.5)]
        for lon in range(20)
        for lat in range(20)
    }
    assert (
        20
        <= overlap_join(diagonal_df, subdivide_shapes(spark, squares))
        .select("b.name")
        .distinct()
        .count()
        <= 80
    )


def test_spatial_join_includes_touching_and_containment_but_excludes_near_misses(spark):
    notched_ring = [
        (0, 0),
        (20, 0),
        (20, 10),
        (15, 10),
        (15, 5),
        (10, 5),
        (10, 10),
        (0, 10),
    ]
    intersecting = {
        "inside": box(1, 1, 2, 2),
        "around": box(-30, -30, 40, 40),
        "equal": notched_ring,
        "one shared corner": box(20, 10, 21, 11),
        "along the meridian": box(-1, 2, 0, 3),
        "along the equator": box(3, -1, 4, 0),
        "tip on an edge": [(20, 5), (22, 4), (22, 6)],
        "across without a vertex inside": box(-1, 3, 21, 3.1),
        "under the curved edge": box(4.9, 10.01, 5.1, 10.02),
    }
    disjoint = {
        "in the notch": box(11, 6, 14, 9),
        "over the curved edge": box(4.9, 10.05, 5.1, 10.06),
        "further along the meridian": box(-1, 10.001, 0, 11),
        "further along the equator": box(21, -1, 22, 0),
        "two metres off": box(-1, 2, -2e-5, 3),
        "at the antipode": box(-179, -9, -161, -1),
        "too short": [(1, 1), (2, 2), (1, 1)],
    }
    candidates_df = subdivide_shapes(
        spark, {name: [ring] for name, ring in (intersecting | disjoint).items()}
    )
    pairs_df = find_intersecting_rings(
        subdivide_shapes(spark, {"region": [notched_ring]}), candidates_df
    )
    assert to_multiset(pairs_df) == to_multiset(
        ("region", 0, name, 0) for name in intersecting
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"edges_per_piece": 3, "long_ring": 15}],
    ids=["whole-rings", "long-rings"],
)
def test_spatial_join_matches_brute_force(spark, options):
    left = random_shapes(1, 25, [2, 8, 20])
    right = random_shapes(2, 80, [0.001, 0.5, 4, 15])
    expected = [
        (name, landmass, other_name, other_landmass)
        for (name, rings), (other_name, other_rings) in itertools.product(
            left.items(), right.items()
        )
        for (landmass, ring), (other_landmass, other_ring) in itertools.product(
            enumerate(rings), enumerate(other_rings)
        )
        if planar.intersects(ring, other_ring)
    ]
    assert len(expected) > 300
    assert to_multiset(
        find_intersecting_rings(
            subdivide_shapes(spark, left, **options),
            subdivide_shapes(spark, right, **options),
        )
    ) == to_multiset(expected)


def test_neighbour_pairs_match_brute_force(spark):
    shapes = random_shapes(3, 50, [0.01, 3, 12])
    expected = [
        (name, other_name)
        for name, other_name in itertools.combinations(sorted(shapes), 2)
        if any(
            itertools.starmap(
                planar.intersects, itertools.product(shapes[name], shapes[other_name])
            )
        )
    ]
    assert to_multiset(
        find_neighbour_pairs(subdivide_shapes(spark, shapes))
    ) == to_multiset(expected)


def test_empty_layer_has_no_intersections(spark):
    empty_df = subdivide_shapes(spark, {})
    non_empty_df = subdivide_shapes(spark, {"a": [box(0, 0, 1, 1)]})
    assert find_intersecting_rings(empty_df, non_empty_df).collect() == []
    assert compute_overlap_shares(non_empty_df, empty_df).collect() == []


def test_ring_crossing_antimeridian_is_rejected(spark):
    with pytest.raises(Exception, match="180th meridian"):
        subdivide_shapes(spark, {"a": [[(179, 0), (-179, 0), (179, 1)]]})


def test_overlap_shares_match_dense_sampling_within_tolerance(spark):
    comb = [
        point
        for tooth in range(64)
        for point in box(40 + tooth / 64, 1.5, 40 + (tooth + 0.3) / 64, -1)[::-1]
    ]
    shapes = random_shapes(4, 6, [0.01, 5, 12]) | {
        "overlapping landmasses": [box(30, 0, 32, 2), box(31, 0, 33, 2)],
        "bow tie": [[(30, 3), (33, 5), (33, 3), (30, 5)]],
        "thin arm": [
            [
                (31.9, -4),
                (31.93, -4),
                (31.93, -0.53),
                (34, -0.53),
                (34, -0.5),
                (31.9, -0.5),
            ]
        ],
        "far north": [box(50, 0, 55, 80)],
        "beside": [box(28, 0, 29, 1)],
        "under the comb": [box(40, 0, 41, 1)],
    }
    covers = random_shapes(5, 4, [20]) | {
        "doubled": [box(29, -5, 32, 6), box(29.5, -5, 31.5, 6)],
        "south": [box(49, -1, 56, 40)],
        "comb": [comb],
    }
    zero_area_shapes = {
        "line": [[(30, 0), (30, 1), (30, 2)]],
        "there and back": [[(30, 0), (31, 1), (32, 0), (31, 1)]],
    }
    rows = compute_overlap_shares(
        subdivide_shapes(spark, shapes | zero_area_shapes),
        subdivide_shapes(spark, covers),
    ).collect()
    shares = {(row.shape, row.cover): row.share for row in rows}

    for shape, cover in itertools.product(shapes, covers):
        if any(
            itertools.starmap(
                planar.intersects, itertools.product(shapes[shape], covers[cover])
            )
        ):
            expected = planar.estimate_coverage(shapes[shape], covers[cover])
            assert shares.pop((shape, cover), 0) == pytest.approx(expected, abs=0.02), (
                shape,
                cover,
            )
    assert shares == {}


def test_overlap_shares_handle_slivers_and_doubly_wound_ring(spark):
    widths = (0.1, 1e-4, 5e-5, 1e-8)
    shapes = {
        f"{width}": [[(0, 0), (1, 0), (1, width), (width, width), (width, 1), (0, 1)]]
        for width in widths
    }
    shapes["frame"] = [
        [*box(0, 0, 1, 1), (0, 0), *box(0.01, 0.01, 0.99, 0.99), (0.01, 0.01)]
    ]
    shapes["slanted"] = [[(0, 0), (1e-7, 0), (1 + 1e-7, 1), (1, 1)]]
    expected = {f"{width}": (0.9 - width) / (2 - width) for width in widths} | {
        "frame": 0.89 / 3.96,
        "slanted": 0.3,
    }
    shares_df = compute_overlap_shares(
        subdivide_shapes(spark, shapes),
        subdivide_shapes(spark, {"corner": [box(-1, -1, 0.3, 0.6)]}),
    )
    assert dict(shares_df.select("shape", "share").collect()) == pytest.approx(
        expected, abs=0.02
    )


def test_overlap_shares_shuffle_boundaries_not_scanline_crossings(
    spark, shuffled_per_write
):
    slivers = {
        f"{lon}": [[(lon, 0), (lon + 1e-7, 0), (lon + 1 + 1e-7, 1), (lon + 1, 1)]]
        for lon in range(2)
    }
    shares_df = compute_overlap_shares(
        subdivide_shapes(spark, slivers),
        subdivide_shapes(spark, {"south": [box(-1, -1, 3, 0.4)]}),
    )
    assert dict(shares_df.select("shape", "share").collect()) == pytest.approx(
        dict.fromkeys(slivers, 0.4), abs=0.02
    )
    # Each sliver is sampled along about 50,000 meridians, so shuffling the crossings would exceed this limit.
    assert 0 < sum(shuffled_per_write) < 25_000


def test_long_border_is_not_shuffled_for_each_shape_south_of_it(
    spark, shuffled_per_write
):
    border = [(0.001 * (step % 3 - 1), step / 1600) for step in range(16_001)]
    covers_df = subdivide_shapes(spark, {"west": [[*border, (-1, 10), (-1, 0)]]})
    shapes = {
        f"{row}": [box(-0.003, row / 100, 0.007, (row + 1) / 100)] for row in range(200)
    }
    shares_df = compute_overlap_shares(subdivide_shapes(spark, shapes), covers_df)
    assert dict(shares_df.select("shape", "share").collect()) == pytest.approx(
        dict.fromkeys(shapes, 0.3), abs=0.02
    )
    assert 0 < sum(shuffled_per_write) < len(shapes) * covers_df.count() / 4


def test_overlap_shares_are_independent_of_subdivision_size(spark):
    rng = random.Random(6)
    shapes = {
        f"{lon} {lat}": [box(lon, lat, lon + 1, lat + 1)]
        for lon in range(-6, 6, 2)
        for lat in range(-6, 6, 2)
    }
    shapes["many pieces"] = [planar.random_ring(rng, 2, -3, 2, corners=150)]
    shapes["sliver"] = [[(-7, -5), (-7 + 1e-5, -5), (1e-5, -2), (0, -2)]]
    covers = {
        name: [planar.random_ring(rng, lon, 0, 8, corners=40) for lon in (-1, 1)]
        for name in ("one", "other")
    }

    def compute_shares(max_edges):
        shares_df = compute_overlap_shares(
            *(
                subdivide_shapes(spark, layer, edges_per_piece=max_edges)
                for layer in (shapes, covers)
            )
        )
        return {(row.shape, row.cover): row.share for row in shares_df.collect()}

    single_edge_shares = compute_shares(1)
    assert single_edge_shares == pytest.approx(compute_shares(200), abs=1e-3)
    for pair in itertools.product(["many pieces", "-6 -2", "0 -6", "4 2"], covers):
        expected = planar.estimate_coverage(shapes[pair[0]], covers[pair[1]])
        assert single_edge_shares.get(pair, 0) == pytest.approx(
            expected, abs=0.02
        ), pair


def test_shapes_are_grouped_transitively_by_shared_vertices(spark):
    shapes = {
        "c": [box(0, 0, 1, 1)],
        "b": [box(1, 1, 2, 2), box(8, 8, 9, 9)],
        "d": [box(9, 9, 10, 10)],
        "a": [box(0.5, 0, 3, 3)],
    }
    assert to_multiset(
        find_connected_groups(make_points_df(spark, shapes))
    ) == to_multiset([("a", "a", 1), *((name, "b", 3) for name in "bcd")])


def test_count_overlaps_from_csv_counts_distinct_constituencies_and_sorts_descending(
    spark, tmp_path
):
    def to_csv(shapes):
        rows = (
            f"{name},{index},{lon},{lat},{part}"
            for name, part, ring in shapes
            for index, (lon, lat) in enumerate(ring)
        )
        return "\n".join(["header", *rows])

    regions = [
        ("East,Region", 0, box(5, 0, 9, 4)),
        ('"West, ""Far""",Nation', 0, box(0, 0, 4, 4)),
        ("None,", 0, box(0, 8, 1, 9)),
    ]
    constituencies = [
        ("both", 0, box(3, 1, 6, 2)),
        ("isles", 0, box(1, 1, 2, 2)),
        ("isles", 1, box(1, 3, 2, 5)),
        ("dot", 0, [(1, 1)]),
    ]
    write_files(
        tmp_path, {"regions.csv": to_csv(regions), "areas.csv": to_csv(constituencies)}
    )
    report = count_overlaps(
        spark,
        str(tmp_path / "regions.csv"),
        str(tmp_path / "areas.csv"),
        str(tmp_path / "out"),
    )
    assert list(map(tuple, report.counts.collect())) == [
        ('West, "Far"', 2),
        ("East", 1),
    ]
    assert to_multiset(report.left_out) == to_multiset([("constituency", "dot", 0)])

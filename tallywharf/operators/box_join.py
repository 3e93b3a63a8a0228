"""Spatial join on overlapping bounding boxes, implemented as one equi-join on the cells of a multi-level grid.

No single cell size suits both very large and very small boxes. Each box is assigned, per axis, the finest level whose
cells are at least as large as the box. Two boxes are joined at the coarser of their levels, where each covers at most
four cells (based on Koudas and Sevcik, "Size Separation Spatial Join", SIGMOD 1997). Dense clusters of small boxes are
therefore compared with each other only in small cells, and there is no cell size to tune. When a few large boxes join
many small ones, the grid's cells are salted, and any cell that is still skewed is split into tiles by its row counts.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier
from tallywharf.scratch import materialize

# In degrees (about 10 cm). Cell size grows fourfold per level, so sixteen levels cover the globe.
_MIN_CELL_SIZE = 4.0**-10
_MAX_SALTS = 32
_CELL_COLUMNS = ("_grid", "_salt", "_cell_lon", "_cell_lat")


class _GridLevels(NamedTuple):
    lon: int
    lat: int

    @property
    def code(self) -> int:
        return self.lon * 16 + self.lat


class _GridAssignment(NamedTuple):
    """A box's assignment to a grid. It is replicated to every salt bucket if ``copied``, otherwise hashed to one."""

    grid: int
    salts: int
    copied: bool


_GridAssignments = dict[_GridLevels, list[_GridAssignment]]


def overlap_join(
    a: DataFrame,
    b: DataFrame,
    on: Sequence[str] = (),
    square_cells: bool = True,
    tile_side: int = 8192,
) -> DataFrame:
    """Join rows with equal ``on`` keys and intersecting boxes, returning each pair once, aliased ``a`` and ``b``.

    Both inputs need ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat`` (inclusive bounds). They are scanned twice,
    first to count the boxes in each of the 256 level pairs. Disable ``square_cells`` for long, thin boxes, at the cost
    of more grids. Each task joins at most roughly ``tile_side`` boxes per side of a cell; if any cell could exceed
    that, the inputs are scanned once more.
    """
    extents = [f"max_{axis} - min_{axis}" for axis in _GridLevels._fields]
    if square_cells:
        extents = [f"greatest({', '.join(extents)})"] * 2
    lon_level, lat_level = (
        f"int(ceil(log(4, greatest(({extent}) / {_MIN_CELL_SIZE}, 1))))"
        for extent in extents
    )
    a, b = (
        df.selectExpr("*", f"{lon_level} * 16 + {lat_level} AS _levels")
        for df in (a, b)
    )

    union_df = a.selectExpr("'a' AS side", "_levels").union(
        b.selectExpr("'b'", "_levels")
    )
    counts = {"a": {}, "b": {}}
    for side, code, count in union_df.groupBy("side", "_levels").count().collect():
        counts[side][_GridLevels(*divmod(code, 16))] = count
    *assignments, max_cell_rows = _assign_grids(counts["a"], counts["b"])
    (left_df, right_df), join_keys = map(_explode_cells, (a, b), assignments), [
        *on,
        *_CELL_COLUMNS,
    ]
    if max_cell_rows > tile_side:
        (left_df, right_df), join_keys = _split_skewed_cells(
            left_df, right_df, join_keys, tile_side
        ), [*join_keys, "_tile_a", "_tile_b"]

    conditions = [f"a.{key} = b.{key}" for key in join_keys]
    for axis in _GridLevels._fields:
        conditions += [
            f"a.min_{axis} <= b.max_{axis} AND b.min_{axis} <= a.max_{axis}",
            # Boxes may share several cells. Emit the pair only from the first to avoid duplicates.
            f"(a._nth_{axis} = 0 OR b._nth_{axis} = 0)",
        ]
    # Force a sort-merge join: Spark's size estimates ignore the fan-out to cells and could trigger a broadcast.
    return left_df.alias("a").join(
        right_df.hint("merge").alias("b"), F.expr(" AND ".join(conditions))
    )


def _assign_grids(
    a: Mapping[_GridLevels, int], b: Mapping[_GridLevels, int]
) -> tuple[_GridAssignments, _GridAssignments, int]:
    """Return each side's grid assignments per level pair, given its box counts per level pair.

    Also returns the worst-case row count for one side of a salted cell, assuming all of a grid's boxes share a cell.
    """
    levels_by_grid = defaultdict(lambda: (set(), set()))
    for levels_a, levels_b in product(a, b):
        # The grid id also encodes which side determined each level, so a pair is joined on exactly one grid.
        coarser = _GridLevels(
            max(levels_a.lon, levels_b.lon), max(levels_a.lat, levels_b.lat)
        )
        members_a, members_b = levels_by_grid[
            (levels_a.lon >= levels_b.lon) * 512
            + (levels_a.lat >= levels_b.lat) * 256
            + coarser.code
        ]
        members_a.add(levels_a)
        members_b.add(levels_b)

    assignments_a = defaultdict(list)
    assignments_b = defaultdict(list)
    max_cell_rows = 0
    for grid, (members_a, members_b) in levels_by_grid.items():
        count_a = sum(map(a.get, members_a))
        count_b = sum(map(b.get, members_b))
        # Cap the salt count so that the replicated smaller side never exceeds the larger side.
        n_salts = min(max(count_a, count_b) // min(count_a, count_b), _MAX_SALTS)
        max_cell_rows = max(max_cell_rows, max(count_a, count_b) // n_salts)
        for levels in members_a:
            assignments_a[levels].append(
                _GridAssignment(grid, n_salts, copied=count_a < count_b)
            )
        for levels in members_b:
            assignments_b[levels].append(
                _GridAssignment(grid, n_salts, copied=count_a >= count_b)
            )
    return assignments_a, assignments_b, max_cell_rows


def _split_skewed_cells(
    a: DataFrame, b: DataFrame, cell_keys: list[str], tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each side of a skewed cell into buckets, and replicate its boxes for each bucket of the other side."""
    union_df = a.selectExpr(*cell_keys, "'a' AS side").union(
        b.selectExpr(*cell_keys, "'b'")
    )
    bucket_counts_df = union_df.groupBy(cell_keys).agg(
        *(
            F.expr(f"ceil(count_if(side = '{s}') / {tile_side}) AS _parts_{s}")
            for s in "ab"
        )
    )
    skewed_cells_df = materialize(
        bucket_counts_df.filter("_parts_a * _parts_b > 1"), "crowded-cells"
    )

    def assign_tiles(boxes_df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(*map(quote_identifier, boxes_df.columns)),
            F.coalesce(f"_parts_{side}", F.lit(1)),
        )
        other_buckets = F.expr(
            f"explode(sequence(0, coalesce(_parts_{other_side}, 1) - 1)) AS _tile_{other_side}"
        )
        bucketed_df = boxes_df.join(skewed_cells_df, cell_keys, "left").withColumn(
            f"_tile_{side}", bucket
        )
        return bucketed_df.select("*", other_buckets).drop("_parts_a", "_parts_b")

    return assign_tiles(a, "a", "b"), assign_tiles(b, "b", "a")


def _explode_cells(boxes_df: DataFrame, assignments: _GridAssignments) -> DataFrame:
    """Explode each box into one row per assigned grid, salt and covered cell."""
    assignments_by_code = {
        levels.code: [entry._asdict() for entry in entries]
        for levels, entries in assignments.items()
    }
    schema = "map<string, array<struct<grid int, salts int, copied boolean>>>"
    assignment_map = F.from_json(F.lit(json.dumps(assignments_by_code)), schema)
    cells_df = boxes_df.select(
        "*",
        F.inline(assignment_map[F.expr("string(_levels)")]).alias(
            "_grid", "_salts", "_copied"
        ),
    )
    salts = "IF(_copied, sequence(0, _salts - 1), array(pmod(hash(min_lon, max_lat), _salts)))"
    cells_df = cells_df.selectExpr("*", f"explode({salts}) AS _salt")
    for axis, level in (("lon", "_grid DIV 16 % 16"), ("lat", "_grid % 16")):
        cell_size = f"({_MIN_CELL_SIZE} * shiftleft(1L, 2 * int({level})))"
        cell_range = f"sequence(floor(min_{axis} / {cell_size}), floor(max_{axis} / {cell_size}))"
        cells_df = cells_df.selectExpr(
            "*", f"posexplode({cell_range}) AS (_nth_{axis}, _cell_{axis})"
        )
    return cells_df.drop("_levels", "_salts", "_copied")

"""Tiled pairwise comparison within skewed hash buckets, where one bucket may hold a large fraction of all rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.llm.batches import rebatch_by_key
from tallywharf.operators.skew import lookup_join


def split_into_tiles(entries: DataFrame, side: int, weight: str = "1") -> DataFrame:
    """Split each ``bucket`` into tiles whose probes and targets each have a total ``weight`` of about ``side``.

    Every entry has an ``id`` and is a target; those flagged ``probes`` must be compared with all targets in their
    bucket. An entry is replicated to each ``tile`` it belongs to, with ``is_probe`` and ``is_target`` giving its role
    there. Each probe-target pair occurs in exactly one tile. Buckets with no probes or only one entry are dropped.
    """
    grids = entries.groupBy("bucket").agg(
        F.expr(f"ceil(sum({weight}) FILTER (WHERE probes) / {side}) AS height"),
        F.expr(f"ceil(sum({weight}) / {side}) AS width"),
        F.count("*").alias("members"),
    )
    with_coordinates = lookup_join(
        entries, grids.filter("height > 0 AND members > 1"), ["bucket"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), height) AS own_row",
        "pmod(xxhash64(id), width) AS own_column",
    )
    column_cells = "sequence(own_column, height * width - 1, width)"
    row_cells = "sequence(own_row * width, own_row * width + width - 1)"
    cells = f"if(probes AND width > 1, array_union({column_cells}, {row_cells}), {column_cells})"
    return with_coordinates.selectExpr("*", f"explode({cells}) AS cell").selectExpr(
        "xxhash64(bucket, cell) AS tile",
        "probes AND cell div width = own_row AS is_probe",
        "cell % width = own_column AS is_target",
        *(name for name in entries.columns if name != "probes"),
    )


def map_tiles(
    entries: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles, sorted by ``tile`` and then by ``sort_columns``."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from compare(tiles)

    return (
        entries.repartition("tile")
        .sortWithinPartitions("tile", *sort_columns)
        .mapInArrow(compare_partition, schema)
    )

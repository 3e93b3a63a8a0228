"""Number and repeat rows without moving a whole table, or all copies of a row, into a single partition."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier
from tallywharf.scratch import materialize

# monotonically_increasing_id puts the partition ID in the upper bits and a per-partition row counter in the lower 33.
_COUNTER_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique, non-consecutive ID that increases with ``order_by``. Ties are ordered arbitrarily.

    The source partition ID salts the range key, so a large group of tied rows is spread over several partitions.
    Range boundaries are sampled and would differ on recomputation, so the result is materialized to keep IDs stable.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*order_by, "_origin")
    sorted_df = partitioned_df.sortWithinPartitions(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    return materialize(sorted_df.drop("_origin"), "sorted")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 and ordered by ``order_by``.

    Each range partition is numbered independently and offset by the row counts of the preceding partitions.
    """
    sorted_df = with_position(df, order_by, "_position")
    partition_id = f"int(shiftright(_position, {_COUNTER_BITS}))"
    row_counts = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = itertools.accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = F.expr(f"{offset_sql} + (_position & {(1 << _COUNTER_BITS) - 1})")
    return sorted_df.select(row_number.alias(output_col), "*").drop("_position")


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = 1 << 16, number: str | None = None
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Large counts are split into chunks across tasks.

    If ``number`` is given, add a column of that name that numbers each row's copies from 1.
    """
    count_sql = quote_identifier(count_col)
    chunks_df = df.filter(f"{count_sql} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_sql}, {chunk_size}L)) AS _first"
    )
    explode_sql = f"explode(sequence(_first, least(_first + {chunk_size - 1}, {count_sql}))) AS _copy"
    partitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism,
        *map(quote_identifier, chunks_df.columns),
    )
    repeated_df = partitioned_df.selectExpr("*", explode_sql).drop(count_col, "_first")
    return (
        repeated_df.withColumnRenamed("_copy", number)
        if number
        else repeated_df.drop("_copy")
    )

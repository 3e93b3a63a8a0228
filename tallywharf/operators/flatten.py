"""Flatten nested values into rows and aggregate rows into nested values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.documents import get_value


def flatten(
    df: DataFrame,
    array: Column,
    value_col: str,
    index_col: str,
    keep_childless: bool = False,
) -> DataFrame:
    """Explode ``array`` into rows, with each element in ``value_col`` and its zero-based position in ``index_col``.

    A row with a null or empty array is dropped or, if ``keep_childless`` is set, kept once with both columns null.
    """
    explode_fn = F.posexplode_outer if keep_childless else F.posexplode
    return df.select("*", explode_fn(array).alias(index_col, value_col)).withColumn(
        index_col, F.col(index_col).cast("bigint")
    )


def flatten_keys(
    df: DataFrame, variant_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Explode ``variant_col`` into one row per top-level key. Non-object values produce no rows."""
    return df.select(
        "*",
        F.explode(get_value(variant_col, as_type="map<string,variant>")).alias(
            key_col, value_col
        ),
    )


def nest_rows(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    count_col: str,
    array_col: str,
) -> DataFrame:
    """Return each group's row count in ``count_col`` and a sorted array of structs of ``fields`` in ``array_col``.

    Each group must fit in a single array value, so choose ``keys`` that keep the groups small.
    """
    sorted_structs = F.sort_array(F.collect_list(F.struct(*fields)))
    return df.groupBy(*keys).agg(
        F.count("*").alias(count_col), sorted_structs.alias(array_col)
    )

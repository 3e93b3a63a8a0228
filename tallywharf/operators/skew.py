"""Hot key detection and joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier
from tallywharf.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    If ``lookup_df`` was just grouped by ``keys``, a plain join would reuse that shuffle and adaptive query execution
    would not optimize it. A null-safe join shuffles both sides, so Spark can use runtime statistics to broadcast
    ``lookup_df`` if it is small, or otherwise split the skewed partitions of ``df`` across tasks.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def materialized_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with a ``lookup_df`` derived from a much larger input, such as the current state of a log.

    Spark would only learn its actual size after shuffling ``df``. Materializing it first allows a broadcast join up
    front if it is small enough, with a shuffle join as the fallback. Materialization is skipped if the estimated size
    is already within the broadcast threshold.
    """
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return lookup_join(
        df,
        lookup_df if estimated_bytes <= threshold else materialize(lookup_df, "lookup"),
        keys,
        how,
    )


def has_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Return whether any key has more than ``limit`` rows. If not, each key can safely be processed in one task."""
    return not _keys_above_limit(df, keys, limit).isEmpty()


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Return a materialized DataFrame of the keys with more than ``limit`` rows, or ``None`` if there are none."""
    return (
        materialize(_keys_above_limit(df, keys, limit), "hot-keys")
        if has_hot_keys(df, keys, limit)
        else None
    )


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that do not match ``hot_keys`` and the rows that do, in that order."""
    return lookup_join(df, hot_keys, hot_keys.columns, "left_anti"), lookup_join(
        df, hot_keys, hot_keys.columns, "left_semi"
    )


def _keys_above_limit(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {limit}")
        .drop("_rows")
    )

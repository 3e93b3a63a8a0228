"""Flatten the nested access log. Log rows with the same ``query_id`` are duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.operators.flatten import flatten


def object_ids(objects_col: str) -> Column:
    """Return the distinct non-null object ids in the array column ``objects_col``."""
    return F.expr(f"array_except({objects_col}.object_id, array(CAST(NULL AS string)))")


def extract_table_reads(access_df: DataFrame) -> DataFrame:
    """Return ``query_id`` and ``object_id`` once per log row and table read, without deduplicating log rows.

    Callers deduplicate after applying their own filters, when there are far fewer rows to shuffle.
    """
    return access_df.select(
        "query_id", F.explode(object_ids("base_objects_accessed")).alias("object_id")
    )


def explode_accessed_objects(access_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per table entry, with ``object_id``, ``object_name``, ``column_names`` and ``extra_cols``."""
    objects_df = access_df.selectExpr(
        "query_id", "logged_at", *extra_cols, "inline(base_objects_accessed)"
    )
    return objects_df.filter("object_id IS NOT NULL")


def extract_column_reads(access_df: DataFrame) -> DataFrame:
    """Return one row per query and listed column, with the array indices of the table and the column."""
    queries_df = (
        access_df.filter("size(base_objects_accessed) > 0")
        .select("query_id", "base_objects_accessed")
        .distinct()
    )
    objects_df = flatten(
        queries_df, F.col("base_objects_accessed"), "object", "object_index"
    )
    columns_df = flatten(
        objects_df, F.col("object.column_names"), "column_name", "column_index"
    )
    key_cols = ("query_id", "object_index", "column_index")
    return columns_df.select(
        *key_cols, "object.object_id", "object.object_name", "column_name"
    )

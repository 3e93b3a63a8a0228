"""Audit reads of previously masked columns after a role's clearance was raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.operators.access_log import explode_accessed_objects
from tallywharf.operators.masking import (
    CLEARANCE_TAG,
    UNKNOWN_COLUMN_LEVEL,
    UNKNOWN_ROLE_LEVEL,
    parse_level,
)
from tallywharf.operators.tags import filter_tags_by_name
from tallywharf.operators.timeline import Timeline, as_of_join
from tallywharf.plans.audit import read_audit_logs
from tallywharf.plans.tagging import LEVEL_TAG
from tallywharf.scratch import materialize
from tallywharf.sources.warehouse import read_table

_ASSIGNMENT_ORDER = ["assigned_at", "assignment_id"]
_COLUMN_KEYS = ["object_id", "column_name"]


def build_clearance_periods(assignments: DataFrame) -> DataFrame:
    """Return each role clearance assignment with its ``level``, ``previous`` level and ``ended_at`` timestamp.

    A role starts at level 0 and resets to 0 when its tag is unset or malformed.
    """
    level = F.when(
        F.col("op") == "SET", parse_level("tag_value", UNKNOWN_ROLE_LEVEL)
    ).otherwise(UNKNOWN_ROLE_LEVEL)
    changes = filter_tags_by_name(assignments, "ROLE", CLEARANCE_TAG).select(
        *_ASSIGNMENT_ORDER,
        F.col("object_id").alias("role_name"),
        "tag_value",
        level.alias("level")
    )
    timeline = Timeline(changes, ["role_name"], _ASSIGNMENT_ORDER)
    periods = timeline.previous_values(
        timeline.rows, ["role_name"], {"previous": F.col("level")}
    )
    periods = timeline.next_values(
        periods, ["role_name"], {"ended_at": F.col("assigned_at")}
    )
    return periods.select(
        *changes.columns, F.zeroifnull("previous").alias("previous"), "ended_at"
    )


def count_newly_unmasked_reads(
    assignments: DataFrame, access_log: DataFrame, queries: DataFrame
) -> DataFrame:
    """For each clearance raise, count the newly unmasked columns read while it applied and the queries reading them.

    Each column is evaluated at its sensitivity level as of the query's start time.
    """
    periods = materialize(build_clearance_periods(assignments), "clearances")
    raises = periods.filter("level > previous")
    query_starts = queries.select("query_id", "role_name", "start_time").filter(
        "role_name IS NOT NULL"
    )
    clearances = periods.select("role_name", *_ASSIGNMENT_ORDER, "level", "previous")
    elevated_queries = as_of_join(
        query_starts, clearances, ["role_name"], "start_time", _ASSIGNMENT_ORDER
    ).filter("level > previous")
    elevated_queries = elevated_queries.selectExpr(
        "query_id", "start_time", "assignment_id AS raise_id", "level", "previous"
    )

    object_reads = (
        explode_accessed_objects(access_log)
        .selectExpr("query_id", "object_id", "column_names")
        .join(elevated_queries, "query_id")
    )
    column_reads = object_reads.withColumn(
        "column_name", F.explode("column_names")
    ).drop("column_names")
    required_level = F.when(
        F.col("op") == "SET", parse_level("tag_value", UNKNOWN_COLUMN_LEVEL)
    )
    column_levels = filter_tags_by_name(assignments, "COLUMN", LEVEL_TAG).filter(
        "column_name IS NOT NULL"
    )
    column_levels = column_levels.select(
        *_COLUMN_KEYS, *_ASSIGNMENT_ORDER, required_level.alias("needed")
    )
    protected_reads = as_of_join(
        column_reads, column_levels, _COLUMN_KEYS, "start_time", _ASSIGNMENT_ORDER
    )
    unmasked_reads = protected_reads.filter("needed > previous AND needed <= level")
    counts = unmasked_reads.groupBy(F.col("raise_id").alias("assignment_id")).agg(
        F.count_distinct("query_id").alias("query_count"),
        F.count_distinct(*_COLUMN_KEYS).alias("column_count"),
    )
    raise_details = raises.select(
        "assignment_id", "role_name", "tag_value", "assigned_at", "ended_at"
    )
    return raise_details.join(counts, "assignment_id", "left").fillna(
        {"query_count": 0, "column_count": 0}
    )


def audit_clearance_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every role clearance raise with counts of the newly unmasked reads made while it was in effect."""
    return count_newly_unmasked_reads(
        read_table(spark, data_dir, "tag_assignments"),
        *read_audit_logs(spark, data_dir)
    )

"""Audit the access and query logs for reads of tagged data and its downstream lineage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.calendar import hour_start
from tallywharf.functions.sql_text import string_literal, timestamp_literal
from tallywharf.operators.access_log import (
    extract_column_reads,
    explode_accessed_objects,
    object_ids,
    extract_table_reads,
)
from tallywharf.operators.graph import find_reachable_nodes
from tallywharf.operators.skew import lookup_join, materialized_lookup_join
from tallywharf.operators.tags import filter_table_tags_by_value, filter_tags_by_name
from tallywharf.operators.timeline import as_of_join
from tallywharf.plans.masked_views import load_matrix_policy
from tallywharf.plans.tagging import CLASS_TAG, DATA_TAG, TOP_SECRET, read_catalog_tags
from tallywharf.scratch import materialize
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import read_table

AUDIT_REFERENCE_TIME = datetime(2024, 3, 11, 16)

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8% and is nearly exact at low cardinality.
_SKETCH_BITS = 14


def recent_tagged_reads(
    access_log: DataFrame,
    queries: DataFrame,
    tags: DataFrame,
    tag_value: str,
    hours: float,
    reference_time: datetime,
) -> DataFrame:
    """Return reads of tables currently tagged ``tag_value`` by queries started after ``reference_time`` minus ``hours``.

    Results are sorted newest first. Duplicates are kept so that the audit reflects the log exactly.
    """
    recent_queries = queries.filter(
        f"start_time > {timestamp_literal(reference_time - timedelta(hours=hours))}"
    )
    # Join on query_id first to reduce the log: query IDs are evenly distributed, while reads are skewed by table.
    accessed_objects = explode_accessed_objects(
        access_log.join(recent_queries, "query_id"), "role_name", "start_time"
    )
    tagged_tables = filter_table_tags_by_value(tags, tag_value).select(
        "object_id", "tag_name", "tag_value"
    )
    reads = materialized_lookup_join(
        accessed_objects, tagged_tables, ["object_id"]
    ).orderBy(F.desc("start_time"), "query_id")
    return reads.selectExpr(
        "tag_name", "tag_value", "query_id", "object_name AS table_name", "role_name"
    )


def reads_while_tagged(
    access_log: DataFrame, queries: DataFrame, assignments: DataFrame, tag_value: str
) -> DataFrame:
    """Return one row per read and tag set to ``tag_value`` at query start. ``still_secret`` is true if it still is."""
    tag_keys = ["object_id", "tag_name"]
    history = assignments.filter("domain = 'TABLE'").selectExpr(
        *tag_keys,
        "assigned_at",
        "assignment_id",
        f"op = 'SET' AND tag_value <=> {string_literal(tag_value)} AS is_secret",
    )
    tag_states = history.groupBy(*tag_keys).agg(
        F.bool_or("is_secret").alias("ever_secret"),
        F.expr(
            "max(struct(assigned_at, assignment_id, is_secret)).is_secret AS still_secret"
        ),
    )
    tag_states = materialize(
        tag_states.filter("ever_secret").drop("ever_secret"), "secret-slots"
    )
    reads = lookup_join(
        extract_table_reads(access_log), tag_states, ["object_id"]
    ).distinct()
    reads = reads.join(
        queries.select("query_id", "role_name", "start_time"), "query_id"
    )
    versions = lookup_join(history, tag_states, tag_keys, "left_semi")
    reads_with_tags = as_of_join(
        reads, versions, tag_keys, "start_time", ["assigned_at", "assignment_id"]
    )
    return reads_with_tags.filter("is_secret").select(
        "query_id", *tag_keys, "role_name", "start_time", "still_secret"
    )


def compute_log_delays(
    access_log: DataFrame,
    queries: DataFrame,
    overdue_threshold: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return total, logged and overdue query counts, with the min and max logging delay, per query start hour."""
    joined = queries.join(
        access_log.groupBy("query_id").agg(F.min("logged_at").alias("logged_at")),
        "query_id",
        "left",
    )
    delays = joined.select(
        hour_start("start_time").alias("start_hour"),
        F.expr("CAST(logged_at - start_time AS decimal(18,6)) AS seconds"),
    )
    return delays.groupBy("start_hour").agg(
        F.count("*").alias("query_count"),
        F.count("seconds").alias("logged_count"),
        F.count_if(F.col("seconds") > overdue_threshold.total_seconds()).alias(
            "overdue_count"
        ),
        F.expr("bigint(floor(min(seconds))) AS min_delay_seconds"),
        F.expr("bigint(floor(max(seconds))) AS max_delay_seconds"),
    )


def read_audit_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the access log and the query log."""
    return read_table(spark, data_dir, "access_history"), read_table(
        spark, data_dir, "query_history"
    )


def audit_tagged_access(
    spark: SparkSession,
    data_dir: str,
    tag_value: str = TOP_SECRET,
    hours: float = 4,
    reference_time: datetime = AUDIT_REFERENCE_TIME,
) -> DataFrame:
    """Report which roles recently read tables tagged ``tag_value`` (top secret by default)."""
    return recent_tagged_reads(
        *read_audit_logs(spark, data_dir),
        read_catalog_tags(spark, data_dir),
        tag_value,
        hours,
        reference_time,
    )


def audit_tags_at_query_time(
    spark: SparkSession, data_dir: str, tag_value: str = TOP_SECRET
) -> DataFrame:
    """Report all reads of tables tagged ``tag_value`` at query time, even if the tag has since changed."""
    return reads_while_tagged(
        *read_audit_logs(spark, data_dir),
        read_table(spark, data_dir, "tag_assignments"),
        tag_value,
    )


def audit_log_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report access log latency per hour, which indicates when an audit of that hour is complete."""
    return compute_log_delays(*read_audit_logs(spark, data_dir))


def flatten_accessed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize column reads as a table so that repeated audits do not have to flatten the nested log."""
    reads = extract_column_reads(read_table(spark, data_dir, "access_history"))
    return create_table_as(reads, Table.temporary(spark, "column_reads"))


def tagged_access_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct query, table and user counts and the last read time per role and security class."""
    access_log, queries = read_audit_logs(spark, data_dir)
    class_tags = filter_tags_by_name(
        read_catalog_tags(spark, data_dir), "TABLE", CLASS_TAG
    ).select("object_id", "tag_value")
    reads = materialized_lookup_join(
        extract_table_reads(access_log), class_tags, ["object_id"]
    ).join(queries, "query_id")
    return reads.groupBy("role_name", "tag_value").agg(
        F.count_distinct("query_id").alias("query_count"),
        F.count_distinct("object_id").alias("table_count"),
        F.count_distinct("user_name").alias("user_count"),
        F.max("start_time").alias("last_read"),
    )


def masked_column_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each role has queried that the permission matrix masks for that role."""
    reads = _protected_column_reads(spark, data_dir)
    usage = reads.groupBy("role_name", "object_id", "column_name", "tag_value").agg(
        F.count_distinct("query_id").alias("query_count"),
        F.max("start_time").alias("last_read"),
    )
    return (
        load_matrix_policy(spark, data_dir)
        .judge(usage)
        .filter("NOT allowed")
        .select(*usage.columns)
    )


def matrix_grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query count and last read time per grant in the permission matrix. Unused grants could be revoked."""
    reads = _protected_column_reads(spark, data_dir)
    usage = reads.groupBy("role_name", "tag_value").agg(
        F.count_distinct("query_id").alias("query_count"),
        F.max("start_time").alias("last_read"),
    )
    grants = load_matrix_policy(spark, data_dir).grants()
    return grants.join(usage, ["role_name", "tag_value"], "left").fillna(
        {"query_count": 0}
    )


def untagged_tables_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accessed tables that have no security class, with their latest name and whether they ever had one."""
    reads = explode_accessed_objects(read_table(spark, data_dir, "access_history"))
    usage = reads.groupBy("object_id").agg(
        F.expr(
            "max(IF(object_name IS NULL, NULL, struct(logged_at, object_name))).object_name AS table_name"
        ),
        F.count_distinct("query_id").alias("query_count"),
    )
    class_assignments = filter_tags_by_name(
        read_table(spark, data_dir, "tag_assignments"), "TABLE", CLASS_TAG
    )
    tag_states = class_assignments.groupBy("object_id").agg(
        F.expr("max(struct(assigned_at, assignment_id, op)).op = 'SET' AS is_tagged"),
        F.expr("bool_or(op = 'SET') AS was_tagged"),
    )
    untagged = usage.join(tag_states, "object_id", "left").filter(
        "is_tagged IS NOT TRUE"
    )
    return untagged.drop("is_tagged").fillna({"was_tagged": False})


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who read each table, using one HyperLogLog sketch per table."""
    access_log, queries = read_audit_logs(spark, data_dir)
    # Hash the user name because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("user_name"), F.xxhash64("user_name")), _SKETCH_BITS
    )
    return (
        extract_table_reads(access_log)
        .join(queries, "query_id")
        .groupBy("object_id")
        .agg(
            F.hll_sketch_estimate(sketch).alias("approx_users"),
            F.max("start_time").alias("last_read"),
        )
    )


def trace_secret_copies(
    spark: SparkSession, data_dir: str, tag_value: str = TOP_SECRET
) -> DataFrame:
    """Find tables that may hold secret data by tracing lineage through queries that read one table and write another."""
    secret_tables = filter_table_tags_by_value(
        read_catalog_tags(spark, data_dir), tag_value
    ).select("object_id")
    lineage_edges = read_table(spark, data_dir, "access_history").select(
        object_ids("base_objects_accessed").alias("sources"),
        object_ids("objects_modified").alias("targets"),
    )
    return find_reachable_nodes(secret_tables, lineage_edges).toDF(
        "object_id", "hops", "source_id"
    )


def _protected_column_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged read of a column governed by the permission matrix, excluding queries with no role."""
    access_log, queries = read_audit_logs(spark, data_dir)
    protected_columns = filter_tags_by_name(
        read_catalog_tags(spark, data_dir), "COLUMN", DATA_TAG
    ).filter("column_name IS NOT NULL")
    accessed_columns = explode_accessed_objects(access_log).selectExpr(
        "query_id", "object_id", "explode(column_names) AS column_name"
    )
    reads = materialized_lookup_join(
        accessed_columns, protected_columns, ["object_id", "column_name"]
    )
    return reads.join(queries.filter("role_name IS NOT NULL"), "query_id")

"""Alerts on reads of monitored tables, emitted as soon as the query appears in both audit logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.operators.access_log import extract_table_reads
from tallywharf.operators.skew import lookup_join
from tallywharf.operators.tags import filter_table_tags_by_value
from tallywharf.plans.tagging import TOP_SECRET, read_catalog_tags
from tallywharf.scratch import materialize
from tallywharf.sources.table import Table
from tallywharf.sources.warehouse import stream_table
from tallywharf.streaming.sinks import run_stream


def raise_alerts(
    access_log: DataFrame,
    query_log: DataFrame,
    monitored_tables: DataFrame,
    target: Table,
    interval: str | None = None,
) -> DataFrame:
    """Append one alert to ``target`` per query and monitored ``object_id`` it read, and return the alerts.

    Either stream may lag the other indefinitely, so state is never evicted. State is keyed by query and stored on the
    executors' disks, and each batch touches only the entries for its own queries. Events are deduplicated first, so an
    entry is updated exactly once with both sides present, and that update emits its alerts.
    """
    monitored_tables = materialize(
        monitored_tables.select("object_id").distinct(), "watched"
    )
    reads = lookup_join(
        extract_table_reads(access_log), monitored_tables, ["object_id"], "left_semi"
    )
    readers = query_log.select(
        "query_id", F.struct("role_name", "user_name", "start_time").alias("reader")
    )
    events = reads.unionByName(readers, allowMissingColumns=True).dropDuplicates(
        ["query_id", "object_id"]
    )
    state = events.groupBy("query_id").agg(
        F.collect_list("object_id").alias("objects"), F.max("reader").alias("reader")
    )
    alerts = state.filter("reader IS NOT NULL").selectExpr(
        "query_id", "explode(objects) AS object_id", "reader.*"
    )
    run_stream(alerts, target, target.append, interval, mode="update", large_state=True)
    return target.read()


def stream_tagged_access(
    spark: SparkSession, data_dir: str, tag_value: str = TOP_SECRET
) -> DataFrame:
    """Stream both audit logs and return alerts for all reads of tables tagged with ``tag_value``."""
    access_log, query_log = (
        stream_table(spark, data_dir, name)
        for name in ("access_history", "query_history")
    )
    tagged_tables = filter_table_tags_by_value(
        read_catalog_tags(spark, data_dir), tag_value
    )
    return raise_alerts(
        access_log, query_log, tagged_tables, Table.temporary(spark, "alerts")
    )

"""Tables maintained from logs whose rows may arrive out of order and arbitrarily late. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.operators.change_log import ChangeLog
from tallywharf.operators.tags import TAG_KEYS, get_latest_assignments
from tallywharf.operators.weekly import truncate_to_week, overflow_safe_sum
from tallywharf.plans.change_capture import KEY, TRACKED_COLUMNS
from tallywharf.sources.table import Table
from tallywharf.sources.warehouse import read_table, stream_table
from tallywharf.streaming.sinks import (
    COMPACT_AFTER,
    KeyedTable,
    cluster_by_key,
    run_stream,
    filter_by_batch_keys,
    plan_compaction,
)


def upsert_weekly_totals(
    payments: DataFrame, target: Table, interval: str | None = None
) -> DataFrame:
    """Upsert the count and total for each week and card type with new payments, and return the totals.

    The state is one row per week and card type, so it needs no watermark. Amounts are stored as decimals and cast to
    bigint only in the result, so a total that temporarily exceeds 64 bits doesn't fail the stream.
    """
    totals = KeyedTable(target, ["payment_date", "card_type"])
    updates = (
        truncate_to_week(payments, "payment_date")
        .groupBy(*totals.keys)
        .agg(
            F.count("*").alias("payment_count"),
            overflow_safe_sum("amount_spent").alias("amount"),
        )
    )
    run_stream(updates, target, totals.upsert, interval, mode="update")
    return totals.read().withColumn("amount", F.col("amount").cast("bigint"))


def sync_current_tags(
    assignments: DataFrame, target: Table, interval: str | None = None
) -> DataFrame:
    """Upsert tags that are set, delete those that are unset, and return the current tags.

    The state holds the latest assignment per tag key, even an UNSET, so a late row cannot restore a stale value.
    """
    tags = KeyedTable(target, TAG_KEYS)
    updates = get_latest_assignments(assignments).selectExpr(
        *TAG_KEYS, "tag_value", "assigned_at", "op <> 'SET' AS is_unset"
    )

    def merge_batch(batch: DataFrame, label: str) -> None:
        tags.upsert(batch, label, deleted="is_unset")

    run_stream(updates, target, merge_batch, interval, mode="update", large_state=True)
    return tags.read()


def sync_replica(
    log: ChangeLog,
    target: Table,
    interval: str | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Maintain a table replica from a streaming change ``log`` and return the replica.

    The companion tables ``original`` and ``journal`` hold the initial snapshot and the compacted change statements.
    Both are clustered by key so that a batch reads only the buckets it needs. The rows for each key in a batch are
    recomputed from these tables, so late statements are applied in order and duplicates are ignored.
    """
    replica = KeyedTable(target, [log.key], compact_after)
    snapshot = target.companion("original")
    journal = target.companion("journal")
    if not target.exists():
        snapshot.replace(cluster_by_key(log.original, log.key))
        replica.replace(log.original)

    def compact_statements(statements: DataFrame) -> DataFrame:
        return cluster_by_key(
            ChangeLog(log.original, statements, log.key).latest_statements(), log.key
        )

    def merge_batch(batch: DataFrame, label: str) -> None:
        journal.append(compact_statements(batch), label)
        changes = journal.rows_of(label)
        affected_log = ChangeLog(
            *filter_by_batch_keys(changes, log.key, snapshot.read(), journal.read()),
            log.key,
        )
        current_rows = affected_log.rows_at().withColumn("is_gone", F.lit(False))
        tombstones = (
            changes.select(log.key).distinct().withColumn("is_gone", F.lit(True))
        )
        replica.upsert(
            current_rows.unionByName(tombstones, allowMissingColumns=True),
            label,
            deleted="is_gone",
        )
        if (num_retained := plan_compaction(journal, compact_after)) is not None:
            journal.replace(
                compact_statements(journal.rows_after(num_retained)), kept=num_retained
            )

    run_stream(log.statements, target, merge_batch, interval)
    return replica.read()


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payments and return the weekly totals per card type."""
    return upsert_weekly_totals(
        stream_table(spark, data_dir, "payments"),
        Table.temporary(spark, "weekly_totals"),
    )


def stream_current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tag assignments and return the current tags."""
    return sync_current_tags(
        stream_table(spark, data_dir, "tag_assignments"),
        Table.temporary(spark, "current_tags"),
    )


def stream_employee_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employee change log and return a replica of each employee's department and job title."""
    snapshot = read_table(spark, data_dir, "employees").select(KEY, *TRACKED_COLUMNS)
    log = ChangeLog(snapshot, stream_table(spark, data_dir, "employee_changes"), KEY)
    return sync_replica(log, Table.temporary(spark, "employee_replica"))

"""Change data capture (CDC) for the employees table: merge its log, and read and consume tracked column changes."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywharf.functions.calendar import hour_start
from tallywharf.functions.sql_text import quote_identifier, string_literal
from tallywharf.operators.change_history import build_validity_periods
from tallywharf.operators.change_log import END, POSITION, START, Bookmark, ChangeLog
from tallywharf.operators.skew import lookup_join, materialized_lookup_join
from tallywharf.plans.table_loads import copy_by_name
from tallywharf.scratch import materialize
from tallywharf.sources.parquet_files import read_file_set
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import read_table, table_path

KEY = "employee_id"
TRACKED_COLUMNS = ("dept", "job_title")
DEFAULT_BOOKMARK = Bookmark(datetime(2024, 3, 4))


class ChangeStream:
    """A consumer of a change log or a view of one. Reads have no side effects; writing to ``delta`` consumes changes.

    Statements can arrive late, so a timestamp alone cannot track what has been consumed. The companion table
    ``consumed`` records the individual statements. A write to it is committed only once ``delta`` has a write with
    the same label, so changes and progress commit atomically and a restart neither loses nor duplicates a change.
    Statements up to ``start`` are treated as already consumed.
    """

    def __init__(self, log: ChangeLog, delta: Table, start: Bookmark = START) -> None:
        self.log = log
        self.delta = delta
        self.start = start
        self._consumed = delta.companion("consumed")

    def bookmark(self) -> Bookmark:
        """Return the latest consumed log position. Late-arriving statements before it may still be unconsumed."""
        return max([self.start, *map(Bookmark.from_label, self.delta.labels())])

    def unconsumed(self) -> DataFrame:
        """Return ``change_id``, ``changed_at`` and the key of every unconsumed statement, including late arrivals."""
        return self._backlog(END).filter("is_new").drop("deliveries", "is_new")

    def pending(self) -> DataFrame:
        """Return the net changes between the last consumed state and the current state."""
        if not self.delta.exists():
            return self.log.net_changes(self.start)
        return self.log.effect_of(materialize(self.unconsumed(), "unconsumed"))

    def has_data(self) -> bool:
        """Return whether any changes are pending."""
        return not self.pending().isEmpty()

    def consume(self) -> None:
        """Append the pending changes to the delta table."""
        label, new_statements = self._take_backlog(END)
        if not self.delta.exists():
            self.delta.append(self.log.net_changes(self.start), label)
        elif not new_statements.isEmpty():
            self.delta.append(self.log.effect_of(new_statements), label)

    def consume_daily(self, through: date | None = None) -> None:
        """Write each day's net changes to the delta table, up to the date ``through`` or the latest statement.

        Missed days are backfilled in a single write. A day with no net changes still advances the bookmark.
        If statements arrive for a day already consumed, their keys are recomputed from that day onward, and the writes
        covering those days are superseded. The result is therefore independent of how the log was split across runs.
        """
        label, new_statements = self._take_backlog(
            END if through is None else Bookmark.end_of(through)
        )
        until = Bookmark.from_label(label)
        first_day = new_statements.selectExpr("date(min(changed_at))").first()[0]
        if not self.delta.exists():
            self.delta.append(self.log.daily_changes(self.start, until), label)
        elif first_day is None:
            if until > self.bookmark():
                self.delta.append(self.delta.read().limit(0), label)
        else:
            since = max(self.start, Bookmark.end_of(first_day - timedelta(days=1)))
            changes = self.log.narrowed_to(new_statements).daily_changes(since, until)
            writes = self.delta.live_writes()
            retained_count = sum(
                Bookmark.from_label(write.label) <= since for write in writes
            )
            if retained_count < len(writes):
                superseded = self.delta.rows_after(retained_count)
                is_before_first_day = F.col("batch_date") < first_day
                unaffected = lookup_join(
                    superseded.filter(~is_before_first_day),
                    new_statements.select(self.log.key),
                    [self.log.key],
                    "left_anti",
                )
                changes = changes.union(superseded.filter(is_before_first_day)).union(
                    unaffected
                )
            self.delta.replace(changes, label, retained_count)

    def _take_backlog(self, limit: Bookmark) -> tuple[str, DataFrame]:
        """Record the backlog as consumed under a new label; return the label and the new statements."""
        until = max(self.bookmark(), min(limit, self.log.last_position()))
        label = f"{until.label}_{len(self._consumed.writes()) + 1}"
        self._consumed.append(self._backlog(until), label)
        return label, self._consumed.rows_of(label).filter("is_new")

    def _backlog(self, until: Bookmark) -> DataFrame:
        """Return each statement with its count of unconsumed ``deliveries`` and ``is_new`` (false for redeliveries).

        The log and the consumed statements are first reconciled by count and checksum per hour. Only mismatched
        hours are compared statement by statement, so unchanged history is scanned but never shuffled.
        """
        statement_keys = ["change_id", "changed_at", quote_identifier(self.log.key)]
        entries = self.log.statements.filter(
            f"{POSITION} > {self.start.sql} AND {POSITION} <= {until.sql}"
        )
        entries = entries.selectExpr(*statement_keys, "1L AS deliveries")
        if labels := self.delta.labels():
            entries = entries.union(
                self._consumed.rows_of(*labels).selectExpr(
                    *statement_keys, "-deliveries"
                )
            )
            entries = entries.withColumn("_hour", hour_start("changed_at"))
            has_mismatch = F.expr(
                "sum(deliveries) <> 0 OR sum(decimal(deliveries) * xxhash64(change_id)) <> 0 AS differs"
            )
            changed_hours = materialize(
                entries.groupBy("_hour").agg(has_mismatch).filter("differs"),
                "changed-hours",
            )
            entries = entries.join(changed_hours, "_hour", "left_semi")
        aggregations = F.sum("deliveries").alias("deliveries"), F.expr(
            "min(deliveries) > 0 AS is_new"
        )
        return (
            entries.groupBy(*statement_keys).agg(*aggregations).filter("deliveries > 0")
        )


def merge_changes(log: ChangeLog, target: Table) -> DataFrame:
    """Apply all statements and write the resulting snapshot to ``target``.

    The snapshot is always rebuilt from the original rows, so reruns are idempotent and late statements apply in order.
    """
    return create_table_as(log.rows_at(), target)


def track_columns(
    extract_path: str,
    statements: DataFrame,
    key: str,
    columns: Sequence[str],
    table: Table,
    delta: Table,
) -> ChangeStream:
    """Load a Parquet extract into ``table``, apply ``statements``, and capture changes to ``columns`` in ``delta``.

    Returns the fully consumed stream. Later runs are incremental: they recompute only the keys with new
    statements, including late arrivals, and append the difference from their last consumed state.
    """
    if "extract" not in table.labels():
        table.create(read_file_set(table.spark, extract_path).schema)
        copy_by_name([extract_path], table, label="extract")
    log = ChangeLog(table.read(as_of="extract"), statements, key)
    stream = ChangeStream(log.view(columns), delta)
    if delta.exists():
        affected_keys = materialize(
            stream.unconsumed().select(quote_identifier(key)).distinct(), "touched-keys"
        )
        table.replace(
            lookup_join(table.read(), affected_keys, [key], "left_anti").union(
                log.narrowed_to(affected_keys).rows_at()
            )
        )
    else:
        merge_changes(log, table)
    stream.consume()
    return stream


def check_pending_by_column(
    log: ChangeLog, bookmarks: Mapping[str, Bookmark]
) -> DataFrame:
    """For each named bookmark and column, report whether a stream tracking only that column ``has_data``."""
    aliases = {
        bookmark: f"at_{index}"
        for index, bookmark in enumerate(sorted({END, *bookmarks.values()}))
    }
    end_alias = aliases[END]
    check_exprs = (
        f"struct({string_literal(name)} AS bookmark, {string_literal(column)} AS watched_column, "
        f"count_if(({aliases[bookmark]} IS NULL) <> ({end_alias} IS NULL) "
        f"OR NOT {aliases[bookmark]}.{quote_identifier(column)} <=> {end_alias}.{quote_identifier(column)}) > 0 AS has_data)"
        for name, bookmark in bookmarks.items()
        for column in log.columns
    )
    images = log.images(**{name: bookmark for bookmark, name in aliases.items()})
    return images.agg(F.expr(f"array({', '.join(check_exprs)}) AS answers")).selectExpr(
        "inline(answers)"
    )


def find_late_statements(statements: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the statements that a consumer would miss if it read by event time at the end of each day.

    ``arrived_at`` is a statement's first delivery time, and ``bookmark`` is the latest ``changed_at`` that arrived on
    an earlier day. A statement is late if its ``changed_at`` is at or before that; ``behind_seconds`` is the lag.
    """
    first_arrivals = deliveries.groupBy("change_id").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    delivered = statements.dropDuplicates(["change_id"]).join(
        first_arrivals, "change_id"
    )
    delivered = materialize(
        delivered.withColumn("day", F.to_date("arrived_at")), "arrived"
    )
    # This unpartitioned window processes only one row per calendar day.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    bookmarks = delivered.groupBy("day").agg(
        F.max(F.max("changed_at")).over(earlier_days).alias("bookmark")
    )
    late = (
        materialized_lookup_join(delivered, bookmarks, ["day"])
        .filter("changed_at <= bookmark")
        .drop("day")
    )
    return late.withColumn(
        "behind_seconds",
        F.expr("bigint(floor(CAST(bookmark - changed_at AS decimal(18,6))))"),
    )


def read_employee_change_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    """Read the employees table and its change log."""
    return ChangeLog(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "employee_changes"),
        KEY,
    )


def apply_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the employees table with its entire change log applied."""
    return merge_changes(
        read_employee_change_log(spark, data_dir), Table.temporary(spark, "employees")
    )


def track_employee_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, apply the log, and return the delta table of changes to dept and job title."""
    table = Table.temporary(spark, "employees")
    delta = Table.temporary(spark, "employee_delta")
    statements = read_table(spark, data_dir, "employee_changes")
    track_columns(
        table_path(data_dir, "employees"),
        statements,
        KEY,
        TRACKED_COLUMNS,
        table,
        delta,
    )
    return delta.read()


def consume_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the delta table of daily net changes to dept and job title."""
    delta = Table.temporary(spark, "employee_delta")
    ChangeStream(
        read_employee_change_log(spark, data_dir).view(TRACKED_COLUMNS), delta
    ).consume_daily()
    return delta.read()


def late_change_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee change statements that arrived after the daily bookmark had passed them, with their lag."""
    statements = read_table(spark, data_dir, "employee_changes").drop(
        "new_value", "new_row"
    )
    return find_late_statements(
        statements, read_table(spark, data_dir, "change_deliveries")
    )


def full_row_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to all columns across the entire log."""
    return read_employee_change_log(spark, data_dir).net_changes()


def pending_changes_since_bookmark(
    spark: SparkSession, data_dir: str, bookmark: Bookmark = DEFAULT_BOOKMARK
) -> DataFrame:
    """Return the net changes to dept and job title since ``bookmark``, without advancing it."""
    view = read_employee_change_log(spark, data_dir).view(TRACKED_COLUMNS)
    return ChangeStream(
        view, Table.temporary(spark, "employee_delta"), start=bookmark
    ).pending()


def has_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns have pending changes at the log's start, middle and end, and before its last statement."""
    log = read_employee_change_log(spark, data_dir)
    last_position = log.last_position()
    before_last = max(
        START, replace(last_position, change_id=last_position.change_id - 1)
    )
    return check_pending_by_column(
        log,
        {
            "start": START,
            "middle": DEFAULT_BOOKMARK,
            "before_last": before_last,
            "end": END,
        },
    )


def employee_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each employee row's dept and job title."""
    periods = build_validity_periods(
        read_employee_change_log(spark, data_dir).view(TRACKED_COLUMNS)
    )
    return create_table_as(periods, Table.temporary(spark, "job_history"))


def dept_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the original employee rows that ended up in a different dept, and how many also changed job title."""
    images = (
        read_employee_change_log(spark, data_dir)
        .view(TRACKED_COLUMNS)
        .images(before=START, after=END)
    )
    transfers = images.filter(
        "before IS NOT NULL AND after IS NOT NULL AND NOT before.dept <=> after.dept"
    )
    return transfers.groupBy(
        F.expr("before.dept AS from_dept"), F.expr("after.dept AS to_dept")
    ).agg(
        F.count("*").alias("transfers"),
        F.expr(
            "count_if(NOT before.job_title <=> after.job_title) AS job_title_changes"
        ),
    )

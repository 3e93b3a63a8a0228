"""Compute table snapshots and net changes at any point in a log of INSERT, UPDATE and DELETE statements.

Statements are not replayed sequentially. At any point, a row exists if its key has had no DELETE since the row was
inserted, and each column holds the key's latest UPDATE since then. The latest statements are found with max
aggregations, which Spark partially aggregates before the shuffle, so the log can be arbitrarily skewed by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import (
    quote_identifier,
    string_literal,
    timestamp_literal,
)
from tallywharf.operators.change_feed import build_feed_from_images
from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import materialize

_MAX_CHANGE_ID = 2**63 - 1


@dataclass(frozen=True, order=True)
class Bookmark:
    """The log position just after a statement or, without a ``change_id``, after all statements at that timestamp."""

    changed_at: datetime
    change_id: int = _MAX_CHANGE_ID

    @classmethod
    def end_of(cls, day: date) -> Bookmark:
        """Return the position after all statements of a calendar day."""
        return cls(datetime.combine(day, time.max))

    @classmethod
    def from_label(cls, label: str) -> Bookmark:
        """Parse a bookmark from its ``label``, ignoring any underscore-separated suffix."""
        timestamp, change_id, *_ = label.split("_")
        return cls(datetime.fromisoformat(timestamp), int(change_id))

    @property
    def label(self) -> str:
        """The bookmark serialized as a label for a table write."""
        return f"{self.changed_at.date().isoformat()}T{self.changed_at:%H%M%S.%f}_{self.change_id}"

    @property
    def sql(self) -> str:
        """The bookmark as a SQL struct that can be compared with statement positions."""
        return f"named_struct('changed_at', {timestamp_literal(self.changed_at)}, 'change_id', {self.change_id}L)"


START = Bookmark(datetime.min, -_MAX_CHANGE_ID)
END = Bookmark(datetime.max)

POSITION = "struct(changed_at, change_id)"


@dataclass(frozen=True)
class ChangeLog:
    """A table's ``original`` rows and the ``statements`` applied since, in (changed_at, change_id) order.

    A statement has ``change_id``, ``changed_at``, ``op`` and the ``key``. ``UPDATE`` sets ``set_column`` to
    ``new_value`` in every existing row with that key, ``DELETE`` removes those rows, and ``INSERT`` adds the struct
    ``new_row``. Keys need not be unique, and a null key matches no row. Duplicate deliveries are applied once.
    """

    original: DataFrame
    statements: DataFrame
    key: str

    @property
    def columns(self) -> list[str]:
        """The table's non-key columns."""
        return [name for name in self.original.columns if name != self.key]

    def view(self, columns: Sequence[str]) -> ChangeLog:
        """Project the log onto the key and ``columns``. Updates to other columns have no effect."""
        return replace(self, original=self.original.select(self.key, *columns))

    def last_position(self) -> Bookmark:
        """Return the position just after the latest statement."""
        positions = self.statements.select("changed_at", "change_id").orderBy(
            F.desc("changed_at"), F.desc("change_id")
        )
        return next((Bookmark(*position) for position in positions.take(1)), START)

    def rows_at(self, bookmark: Bookmark = END) -> DataFrame:
        """Return a snapshot of the table as of ``bookmark``."""
        images_df = self.images(image=bookmark).filter("image IS NOT NULL")
        return images_df.select(self.key, "image.*").select(
            *map(quote_identifier, self.original.columns)
        )

    def net_changes(self, since: Bookmark = START, until: Bookmark = END) -> DataFrame:
        """Return the change feed between two bookmarks. Images are compared per row, so reverted changes are omitted."""
        statements_in_range = self.statements.filter(
            f"{POSITION} > {since.sql} AND {POSITION} <= {until.sql}"
        )
        log = self if since == START else self.narrowed_to(statements_in_range)
        return build_feed_from_images(log.images(before=since, after=until), [self.key])

    def effect_of(self, selected_df: DataFrame) -> DataFrame:
        """Return the change feed from the table without the selected statements to the table with them in log order.

        ``selected_df`` must have exactly one row per statement, with its ``change_id`` and key.
        """
        log = self.narrowed_to(selected_df)
        flags_df = selected_df.selectExpr("change_id", "true AS _chosen")
        log = replace(
            log, statements=log.statements.join(flags_df, "change_id", "left")
        )
        return build_feed_from_images(
            log._images_after(before="_chosen IS NULL", after="true"), [self.key]
        )

    def narrowed_to(self, df: DataFrame) -> ChangeLog:
        """Filter the log to the keys in ``df``, materialized so that Spark can apply a small key set during the scan."""
        keys = materialize(
            df.select(quote_identifier(self.key)).distinct(), "touched-keys"
        )
        filtered_dfs = (
            lookup_join(table, keys, [self.key], "left_semi")
            for table in (self.original, self.statements)
        )
        return ChangeLog(*filtered_dfs, self.key)

    def daily_changes(
        self, since: Bookmark = START, until: Bookmark = END
    ) -> DataFrame:
        """Compute ``net_changes`` for each calendar day (``batch_date``) between two bookmarks in a single pass."""
        # Statements up to `since` are aggregated under a null date, which sorts first.
        batch_date = F.expr(
            f"IF({POSITION} > {since.sql}, date(changed_at), NULL) AS batch_date"
        )
        statements = self.statements.filter(
            f"({self._is_edit} OR op = 'INSERT') AND {POSITION} <= {until.sql}"
        )
        edit_exprs = self._marks()
        max_exprs = (
            F.expr(f"max({expr}) AS {name}") for name, expr in edit_exprs.items()
        )
        daily_df = statements.groupBy(self.key, batch_date).agg(*max_exprs)
        window = Window.partitionBy(self.key).orderBy("batch_date")

        def cumulative_summary(end_offset: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, end_offset)
            return F.struct(
                *(F.max(name).over(frame).alias(name) for name in edit_exprs)
            )

        daily_df = daily_df.select(
            self.key,
            "batch_date",
            cumulative_summary(-1).alias("_morning"),
            cumulative_summary(0).alias("_evening"),
        )
        images_df = lookup_join(
            self.births(), daily_df.filter("batch_date IS NOT NULL"), [self.key]
        ).select(
            "batch_date",
            self.key,
            self._image(
                "_morning",
                f"_born <= {since.sql} OR date(_born.changed_at) < batch_date",
            ).alias("before"),
            self._image(
                "_evening",
                f"_born <= {until.sql} AND date(_born.changed_at) <= batch_date",
            ).alias("after"),
        )
        return build_feed_from_images(images_df, ["batch_date", self.key])

    def images(self, **bookmarks: Bookmark) -> DataFrame:
        """Return every row that ever existed: its key and, per named bookmark, a struct of its columns (null if absent)."""
        return self._images_after(
            **{
                name: f"{POSITION} <= {bookmark.sql}"
                for name, bookmark in bookmarks.items()
            }
        )

    def births(self, **conditions: str) -> DataFrame:
        """Return every row that ever existed, with its initial values and its insert position ``_born``.

        Each named condition is evaluated on the row's INSERT and added as a column, which is true for original rows.
        """
        quoted_cols = [quote_identifier(name) for name in self.columns]
        condition_exprs = (
            f"{condition} AS {name}" for name, condition in conditions.items()
        )
        inserted_df = self.statements.filter("op = 'INSERT'").selectExpr(
            quote_identifier(self.key),
            *(f"new_row.{name}" for name in quoted_cols),
            f"{POSITION} AS _born",
            *condition_exprs,
        )
        true_exprs = (f"true AS {name}" for name in conditions)
        original_df = self.original.selectExpr(
            quote_identifier(self.key),
            *quoted_cols,
            f"{START.sql} AS _born",
            *true_exprs,
        )
        return original_df.union(inserted_df.distinct())

    def edits(self) -> DataFrame:
        """Return the UPDATE and DELETE statements that can affect the table."""
        return self.statements.filter(self._is_edit)

    def latest_statements(self) -> DataFrame:
        """Compact the log to every INSERT and, per key, the latest DELETE and the latest UPDATE of each column.

        The compacted log produces the same final table. Log segments can be compacted separately and then combined.
        """
        compaction_key = F.expr(
            "struct(op, IF(op = 'UPDATE', set_column, NULL), IF(op = 'INSERT', change_id, NULL))"
        )
        new_row = ", ".join(
            f"new_row.{name} AS {name}" for name in map(quote_identifier, self.columns)
        )
        statement = F.expr(
            f"struct(changed_at, change_id, op, set_column, new_value, struct({new_row}) AS new_row)"
        )
        relevant_df = self.statements.filter(f"{self._is_edit} OR op = 'INSERT'")
        return (
            relevant_df.groupBy(self.key, compaction_key)
            .agg(F.max(statement).alias("last"))
            .select(self.key, "last.*")
        )

    @property
    def _is_edit(self) -> str:
        tracked_cols = ", ".join(map(string_literal, self.columns))
        return f"{quote_identifier(self.key)} IS NOT NULL AND (op = 'DELETE' OR op = 'UPDATE' AND set_column IN ({tracked_cols}))"

    def _images_after(self, **conditions: str) -> DataFrame:
        """Return one row image per named condition, applying only the statements that satisfy it."""
        summaries = []
        for name, condition in conditions.items():
            max_exprs = (
                f"max(IF({condition}, {expr}, NULL)) AS {field}"
                for field, expr in self._marks().items()
            )
            summaries.append(F.expr(f"struct({', '.join(max_exprs)}) AS _{name}"))
        initial_df = self.births(
            **{f"_in_{name}": condition for name, condition in conditions.items()}
        )
        joined_df = lookup_join(
            initial_df,
            self.edits().groupBy(self.key).agg(*summaries),
            [self.key],
            "left",
        )
        return joined_df.select(
            self.key,
            *(
                self._image(f"_{name}", f"_in_{name}").alias(name)
                for name in conditions
            ),
        )

    def _marks(self) -> dict[str, str]:
        """Return SQL expressions whose per-key maxima give the latest DELETE and each column's latest UPDATE."""
        update_struct = f"struct({POSITION} AS position, new_value)"
        edit_exprs = {"deleted": f"IF(op = 'DELETE', {POSITION}, NULL)"}
        for index, name in enumerate(self.columns):
            edit_exprs[f"set_{index}"] = (
                f"IF(op = 'UPDATE' AND set_column = {string_literal(name)}, {update_struct}, NULL)"
            )
        return edit_exprs

    def _image(self, summary_col: str, is_inserted: str) -> Column:
        """Build a row image by applying the edits in the ``summary_col`` struct to a row from ``births``."""
        dtypes = dict(self.original.dtypes)
        value_exprs = (
            f"IF({summary_col}.set_{index}.position > _born, CAST({summary_col}.set_{index}.new_value AS {dtypes[name]}), "
            f"{quote_identifier(name)}) AS {quote_identifier(name)}"
            for index, name in enumerate(self.columns)
        )
        return F.expr(
            f"IF(({is_inserted}) AND ({summary_col}.deleted > _born) IS NOT TRUE, struct({', '.join(value_exprs)}), NULL)"
        )

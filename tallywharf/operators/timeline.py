"""Lag/lead lookups and as-of joins that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.functions.sql_text import quote_identifier
from tallywharf.operators.ordering import with_position
from tallywharf.operators.skew import (
    has_hot_keys,
    find_hot_keys,
    lookup_join,
    split_by_hot_keys,
)
from tallywharf.scratch import materialize

MAX_CHUNK_ROWS = 100_000

# Keys with at most this many versions are matched by array lookup.
SHORT_HISTORY_THRESHOLD = 64


class Timeline:
    """Ordered ``rows`` with a ``_step`` sequence number that strictly increases by ``order`` within each key.

    If any key has more than ``chunk_size`` rows, the steps are split into chunks of at most that size, identified by
    ``run``. One window operates within each chunk, and a second window over one summary row per chunk propagates
    values between chunks.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        chunk_size: int = MAX_CHUNK_ROWS,
    ) -> None:
        self._is_cut = has_hot_keys(rows, keys, chunk_size)
        if self._is_cut:
            self.rows = with_position(rows, [*keys, *order], "_step")
            self.run = F.expr(f"_step DIV {chunk_size}")
        else:
            self.rows = rows.withColumn(
                "_step", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
            )
            self.run = F.lit(0)

    def previous_values(
        self, rows: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
    ) -> DataFrame:
        """Add each named expression's last non-null value over the preceding steps with the same ``keys``.

        ``rows`` must be ``self.rows``, or be derived from it with at most one row per ``_step`` and ``keys``.
        """
        return self._nearest(rows, keys, values, F.asc, F.max_by)

    def next_values(
        self, rows: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
    ) -> DataFrame:
        """Like ``previous_values``, but add the first non-null value over the following steps."""
        return self._nearest(rows, keys, values, F.desc, F.min_by)

    def _nearest(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        values: Mapping[str, Column],
        sort_order: Callable[[str], Column],
        last_by: Callable[[Column, Column], Column],
    ) -> DataFrame:
        rows = rows.withColumn("_run", self.run)
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        chunk_window = preceding_frame.partitionBy(*keys, "_run").orderBy(
            sort_order("_step")
        )
        nearest = rows.withColumns(
            {
                name: F.last(value, True).over(chunk_window)
                for name, value in values.items()
            }
        )
        if not self._is_cut:
            return nearest.drop("_run")

        fill_columns = {name: f"_carried_{index}" for index, name in enumerate(values)}
        last_in_chunk = (
            last_by(value, F.when(F.isnotnull(value), rows["_step"])).alias(
                fill_columns[name]
            )
            for name, value in values.items()
        )
        summaries = rows.groupBy(*keys, "_run").agg(*last_in_chunk)
        summary_window = preceding_frame.partitionBy(*keys).orderBy(sort_order("_run"))
        fill_values = summaries.withColumns(
            {
                name: F.last(name, True).over(summary_window)
                for name in fill_columns.values()
            }
        )
        joined = lookup_join(
            nearest,
            fill_values.dropna(how="all", subset=list(fill_columns.values())),
            [*keys, "_run"],
            "left",
        )
        filled = joined.withColumns(
            {name: F.coalesce(name, fill_columns[name]) for name in values}
        )
        return filled.drop("_run", *fill_columns.values())


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_order: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Left join each event to the latest version with the same keys at or before the event time.

    ``version_order`` is the version time column followed by any tie-breakers. Most keys have few versions and are
    matched by array lookup. For the remaining keys, versions and events are unioned into one timeline to avoid a
    per-key cross join.
    """
    value_columns = (
        name for name in versions.columns if name not in (*keys, *version_order)
    )
    versions = versions.select(
        *keys, F.struct(*version_order, *value_columns).alias("_version")
    )
    time_columns = quote_identifier(event_time), quote_identifier(version_order[0])
    hot_keys = find_hot_keys(versions, keys, short_history_threshold)
    if hot_keys is None:
        matched = _match_in_array(events, versions, keys, *time_columns)
    else:
        events = materialize(events, "events")
        regular_inputs, hot_inputs = zip(
            split_by_hot_keys(events, hot_keys),
            split_by_hot_keys(versions, hot_keys),
            strict=True,
        )
        matched = _match_in_array(*regular_inputs, keys, *time_columns).unionByName(
            _match_on_timeline(*hot_inputs, keys, *time_columns)
        )
    return matched.select(*map(quote_identifier, events.columns), "_match.*")


def _match_in_array(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
) -> DataFrame:
    histories = versions.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_version"), asc=False).alias("_history")
    )
    match = evaluate_once(
        _match=f"get(filter(_history, _version -> _version.{version_time} <= {event_time}), 0)"
    )
    return (
        lookup_join(events, histories, keys, "left").select("*", match).drop("_history")
    )


def _match_on_timeline(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
) -> DataFrame:
    merged = events.unionByName(versions, allowMissingColumns=True)
    merged = merged.selectExpr(
        "*", f"IF(_version IS NULL, {event_time}, _version.{version_time}) AS _time"
    )
    timeline = Timeline(merged, keys, ["_time", F.asc_nulls_last("_version")])
    matched = timeline.previous_values(
        timeline.rows, keys, {"_match": F.expr("IF(_time IS NULL, NULL, _version)")}
    )
    return matched.filter("_version IS NULL").drop("_version", "_time", "_step")

"""Build row validity periods from a table's change log (a type 2 slowly changing dimension)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier, string_literal
from tallywharf.operators.change_log import POSITION, START, ChangeLog
from tallywharf.operators.skew import lookup_join
from tallywharf.operators.timeline import MAX_CHUNK_ROWS, Timeline
from tallywharf.scratch import materialize


def build_validity_periods(
    log: ChangeLog, max_chunk_rows: int = MAX_CHUNK_ROWS
) -> DataFrame:
    """Return one row per version of each table row, with ``valid_from`` and ``valid_to``.

    ``valid_from`` is null for an original row's first version, and ``valid_to`` is null for a current version. No task
    handles more than ``max_chunk_rows`` statements for one key at a time.
    """
    inserts_df = (
        log.births()
        .withColumnRenamed("_born", "_at")
        .withColumn("_op", F.lit("INSERT"))
    )
    changes_df = log.edits().selectExpr(
        quote_identifier(log.key),
        f"{POSITION} AS _at",
        "op AS _op",
        "set_column AS _column",
        "new_value AS _value",
    )
    timeline = Timeline(
        inserts_df.unionByName(changes_df, allowMissingColumns=True),
        [log.key],
        ["_at"],
        max_chunk_rows,
    )
    statements_df = materialize(_drop_noop_statements(log, timeline), "timeline")

    # A table row is identified by its key and the step that inserted it.
    rows_df = statements_df.filter("_op = 'INSERT'").select(
        log.key, *log.columns, "_life", "_step", "_time", "_op"
    )
    rows_df = rows_df.withColumn("_row", rows_df["_step"])
    changes_df = (
        statements_df.filter("_op <> 'INSERT'")
        .drop(*log.columns)
        .withColumn("_run", timeline.run)
    )
    versions_df = rows_df.drop("_life").unionByName(
        _compute_row_changes(log, rows_df.drop("_step", "_time", "_op"), changes_df)
    )
    periods_df = timeline.next_values(
        versions_df, [log.key, "_row"], {"valid_to": F.col("_time")}
    )
    return periods_df.filter("_op <> 'DELETE'").select(
        log.key, *log.columns, F.expr("_time AS valid_from"), "valid_to"
    )


def _drop_noop_statements(log: ChangeLog, timeline: Timeline) -> DataFrame:
    """Drop statements that cannot change any row, including all duplicate deliveries, from the timeline.

    ``_life`` identifies each interval between a key's DELETEs, and ``_set_<n>`` is column n's previous UPDATE.
    """
    lookback_exprs = {
        "_life": "IF(_op = 'DELETE', _step, NULL)",
        "_last_birth": "IF(_op = 'INSERT', _step, NULL)",
    }
    noop_conditions = ["_last_birth IS NULL", "_last_birth < _life"]
    for index, name in enumerate(log.columns):
        lookback_exprs[f"_set_{index}"] = (
            f"IF({_update_predicate(name)}, struct(_step, _value), NULL)"
        )
        noop_conditions.append(
            f"{_update_predicate(name)} AND _set_{index}._step > _last_birth AND _set_{index}._value <=> _value"
        )
    statements_df = timeline.previous_values(
        timeline.rows,
        [log.key],
        {name: F.expr(sql) for name, sql in lookback_exprs.items()},
    )
    statements_df = statements_df.filter(
        f"_op = 'INSERT' OR ({' OR '.join(noop_conditions)}) IS NOT TRUE"
    )
    return statements_df.selectExpr(
        "*", f"IF(_at > {START.sql}, _at.changed_at, NULL) AS _time"
    ).drop("_at")


def _compute_row_changes(
    log: ChangeLog, rows_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return one row per statement and table row that it deletes or actually changes, with the resulting values.

    Each row is joined only to the chunks of statements between its INSERT and its DELETE.
    """
    interval_keys = [log.key, "_life"]
    chunks_df = changes_df.groupBy(*interval_keys, "_run").agg(
        F.max("_step").alias("_run_end")
    )
    row_chunks_df = lookup_join(rows_df, chunks_df, interval_keys).filter(
        "_row < _run_end"
    )
    matched_df = lookup_join(
        row_chunks_df, changes_df, [*interval_keys, "_run"]
    ).filter("_row < _step")

    dtypes = dict(log.original.dtypes)
    value_exprs = []
    change_conditions = ["_op = 'DELETE'"]
    for index, name in enumerate(log.columns):
        old_value = f"IF(_set_{index}._step > _row, CAST(_set_{index}._value AS {dtypes[name]}), {quote_identifier(name)})"
        new_value = f"CAST(_value AS {dtypes[name]})"
        value_exprs.append(
            f"IF({_update_predicate(name)}, {new_value}, {old_value}) AS {quote_identifier(name)}"
        )
        change_conditions.append(
            f"IF({_update_predicate(name)}, NOT {new_value} <=> {old_value}, false)"
        )
    return matched_df.filter(" OR ".join(change_conditions)).selectExpr(
        quote_identifier(log.key), *value_exprs, "_step", "_time", "_row", "_op"
    )


def _update_predicate(column: str) -> str:
    return f"_op = 'UPDATE' AND _column = {string_literal(column)}"

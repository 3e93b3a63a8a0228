"""Load staged JSON files into a raw table with no fixed schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.scratch import scratch_workspace
from tallywharf.sources.json_files import parse_files, read_documents
from tallywharf.sources.stage import POSITION_COLUMNS, Stage, number_records
from tallywharf.sources.table import Table, create_table_as


def load_raw_documents(
    stage: Stage, raw_table: Table, json_lines: bool = False, lists: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``raw_table`` with the staged documents as ``file_path``, ``doc_index`` and the variant ``document``.

    By default, ``sources.json_files`` reads each file as one JSON value and splits very large files on the arrays named
    in ``lists``. Files that aren't valid JSON are recorded in the companion table ``invalid_files``.

    With ``json_lines``, each non-blank line is one document, and large files are split across tasks. Malformed lines
    are written to the companion table ``quarantine`` with their file path and position; other lines are unaffected.
    """
    return (
        _load_lines(stage, raw_table)
        if json_lines
        else _load_files(stage, raw_table, lists)
    )


def _load_files(stage: Stage, raw_table: Table, lists: Sequence[str]) -> DataFrame:
    with scratch_workspace(stage.spark, "json-load") as materialize:
        files = materialize(stage.files(), "files")
        documents = read_documents(
            stage.contents(files).withColumnRenamed("filename", "file_path"),
            lists=lists,
        )
        documents = create_table_as(documents, raw_table)
        # Re-read only the files that produced no documents, to distinguish empty arrays from invalid JSON.
        unmatched_files = files.join(
            documents.selectExpr("file_path AS filename").distinct(),
            "filename",
            "left_anti",
        )
        unmatched_files = materialize(unmatched_files, "barren-files")
        empty_arrays = stage.contents(unmatched_files).filter(
            F.col("content").rlike(r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z")
        )
        raw_table.companion("invalid_files").replace(
            unmatched_files.join(empty_arrays, "filename", "left_anti")
        )
    return documents


def _load_lines(stage: Stage, raw_table: Table) -> DataFrame:
    # A line is a single valid JSON value if and only if wrapping it in brackets gives a valid one-element array.
    parsed = parse_files(
        stage.records().withColumn("content", F.expr("concat('[', record, ']')"))
    )
    lines = parsed.selectExpr(
        *POSITION_COLUMNS,
        "get(documents, 0) AS document",
        "get(notes, 0).json_text AS json_text",
        "IF(array_size(documents) = 1, NULL, record) AS rejected_line",
    )
    with scratch_workspace(stage.spark, "json-load") as materialize:
        lines = number_records(materialize(lines, "lines"))
        position_exprs = ("filename AS file_path", "file_row_number - 1 AS doc_index")
        malformed_lines = lines.filter("rejected_line IS NOT NULL")
        raw_table.companion("quarantine").replace(
            malformed_lines.selectExpr(*position_exprs, "rejected_line")
        )
        return create_table_as(
            lines.filter("rejected_line IS NULL").selectExpr(
                *position_exprs, "document", "json_text"
            ),
            raw_table,
        )

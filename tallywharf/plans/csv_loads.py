"""Load staged CSV files into typed tables. The loaders differ in how they handle bad records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.operators.skew import lookup_join
from tallywharf.scratch import materialize
from tallywharf.session import run_concurrently
from tallywharf.sources import landing
from tallywharf.sources.csv_files import (
    CsvFeed,
    bad_records,
    has_errors,
    explode_errors,
    split_fields,
)
from tallywharf.sources.stage import Stage, number_records
from tallywharf.sources.table import Table, create_table_as


class IngestResult(NamedTuple):
    """The result of a validated load: the loaded rows, the errors and the rejected files."""

    loaded: DataFrame
    errors: DataFrame
    held_back: DataFrame


def validate_files(feed: CsvFeed) -> DataFrame:
    """Dry-run a load against the feed's schema and return every error with its location. Empty if all are valid."""
    bad_or_first_records = (
        feed.read().drop("row").filter(has_errors() | (F.col("position") == 0))
    )
    return explode_errors(materialize(bad_or_first_records, "bad-records"))


def ingest_files(feed: CsvFeed, target: Table) -> IngestResult:
    """Validate every file, then overwrite ``target`` with the rows of the error-free files.

    Errors are written to the companion table ``errors``. Both steps use the same files, even if more arrive mid-run.
    """
    with feed.parsed() as parsed:
        errors = create_table_as(explode_errors(parsed), target.companion("errors"))
        rejected_files = errors.select("filename").distinct()
        valid_records = lookup_join(parsed, rejected_files, ["filename"], "left_anti")
        return IngestResult(
            create_table_as(valid_records.select("row.*"), target),
            errors,
            rejected_files,
        )


def append_files(
    feed: CsvFeed, target: Table, label: str | None = None, with_origin: bool = False
) -> DataFrame:
    """Append valid records to ``target`` and bad records to its companion ``quarantine``; return the target.

    Quarantined records include their file, row number, raw text and errors. ``with_origin`` also adds ``filename``
    and ``file_row_number`` to the valid rows. A ``label`` makes the call idempotent: a retry completes an interrupted
    load without appending duplicates.
    """
    with feed.parsed() as parsed:
        if with_origin:
            valid_records = number_records(parsed, keep=~has_errors()).select(
                "filename", "file_row_number", "row.*"
            )
        else:
            valid_records = parsed.filter(~has_errors()).select("row.*")
        run_concurrently(
            target.spark,
            lambda: target.append(valid_records, label),
            lambda: target.companion("quarantine").append(bad_records(parsed), label),
        )
    return target.read()


def load_file_bundles(root: str, target: Table) -> DataFrame:
    """Append the bundles under ``root`` to ``target``, and return each record with its location and first ``error``.

    For bad records, ``file_path`` is the only populated data column; it identifies the file to resend.
    """
    feed = landing.file_bundles_feed(target.spark, root)
    loaded = append_files(feed, target, with_origin=True)
    rejected = (
        target.companion("quarantine")
        .read()
        .withColumnRenamed("rejected_record", "record")
    )
    rejected_paths = split_fields(rejected, 1, feed.csv)
    rejected_paths = rejected_paths.selectExpr(
        "filename", "file_row_number", "field_1 AS file_path", "errors[0] AS error"
    )
    return loaded.unionByName(rejected_paths, allowMissingColumns=True)


def consolidate_files(feed: CsvFeed, target: Table) -> DataFrame:
    """Overwrite ``target`` with every record and its ``filename``. Bad values become null; extra fields are dropped."""
    return create_table_as(feed.read().select("filename", "row.*"), target)


def reload_files(
    stage: Stage, requested_files: DataFrame, target: Table, header: bool = True
) -> DataFrame:
    """Overwrite the raw table ``target`` with the unparsed records of each ``filename`` in ``requested_files``.

    No other files are opened. Returns one row per filename: whether the file was ``found``, and its ``rows_loaded``.
    """
    requested_files = (
        requested_files.select("filename")
        .distinct()
        .join(stage.files(), "filename", "left")
    )
    requested_files = create_table_as(requested_files, target.companion("requested"))
    raw_records = create_table_as(
        stage.records(header, requested_files).select("filename", "record"), target
    )
    report = requested_files.join(
        raw_records.groupBy("filename").count(), "filename", "left"
    )
    return report.select(
        "filename",
        F.isnotnull("size").alias("found"),
        F.zeroifnull("count").alias("rows_loaded"),
    )

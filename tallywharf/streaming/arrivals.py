"""Incremental file ingestion. Each file is identified by its full path and never spans micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.documents import get_date, get_string
from tallywharf.operators.keywords import KeywordLookup
from tallywharf.operators.skew import lookup_join
from tallywharf.plans.monarchs import NESTED_LISTS, explode_monarchs
from tallywharf.plans.stage_reports import find_keyword_files
from tallywharf.sources.csv_files import CsvFeed, count_records_by_file
from tallywharf.sources.json_files import parse_files, explode_documents
from tallywharf.sources.stage import Stage
from tallywharf.sources.table import Table
from tallywharf.sources.warehouse import stream_table
from tallywharf.streaming.sinks import run_stream


def load_new_files(
    feed: CsvFeed, target: Table, interval: str | None = None
) -> DataFrame:
    """Append each new CSV file's rows, with its ``filename``, to ``target`` and return that table.

    A file with any bad record is skipped entirely and logged in the companion table ``rejected_files``.
    """
    rejected = target.companion("rejected_files")

    def load_batch(files: DataFrame, label: str) -> None:
        with feed.parsed(files) as parsed:
            rejected.append(
                count_records_by_file(parsed).filter("bad_records > 0"), label
            )
            valid_df = lookup_join(
                parsed.select("filename", "row"),
                rejected.rows_of(label),
                ["filename"],
                "left_anti",
            )
            target.append(valid_df.select("filename", "row.*"), label)

    run_stream(feed.stage.arrivals(), target, load_batch, interval)
    return target.read()


def register_keyword_files(
    stage: Stage, keywords: DataFrame, target: Table, interval: str | None = None
) -> DataFrame:
    """Append an entry to ``target`` for each new file whose path contains a keyword, and return that table."""
    keyword_lookup = KeywordLookup(keywords)

    def register_batch(files: DataFrame, label: str) -> None:
        target.append(find_keyword_files(stage, files, keyword_lookup), label)

    run_stream(stage.arrivals(), target, register_batch, interval)
    return target.read()


def flatten_new_files(
    files: DataFrame, target: Table, interval: str | None = None
) -> DataFrame:
    """Append the monarch records from a stream of JSON files (path, content) to ``target`` and return that table.

    Files that aren't valid JSON are written, with their content, to the companion table ``quarantine``.
    """
    quarantine = target.companion("quarantine")

    def flatten_batch(batch: DataFrame, label: str) -> None:
        parsed = parse_files(batch.withColumn("text", F.col("content")), NESTED_LISTS)
        parsed = parsed.withColumn(
            "text", F.expr("IF(documents IS NULL, text, NULL)")
        ).persist()
        try:
            quarantine.append(
                parsed.filter("documents IS NULL").selectExpr(
                    "file_path", "text AS content"
                ),
                label,
            )
            target.append(
                _select_monarch_details(
                    explode_documents(parsed, "era_doc", "era_index")
                ),
                label,
            )
        finally:
            parsed.unpersist()

    run_stream(files.toDF("file_path", "content"), target, flatten_batch, interval)
    return target.read()


def stream_flatten_monarchs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON archive and return the flattened monarchs table."""
    return flatten_new_files(
        stream_table(spark, data_dir, "monarch_files"),
        Table.temporary(spark, "monarchs"),
    )


def _select_monarch_details(eras: DataFrame) -> DataFrame:
    return explode_monarchs(eras).select(
        "file_path",
        "era_index",
        "house_index",
        F.expr("monarch_index + 1 AS inter_house_id"),
        "era",
        "house",
        get_string("monarch", "Name").alias("name"),
        get_date("monarch", "Birth").alias("birth"),
        get_date("monarch", "Death").alias("death"),
    )

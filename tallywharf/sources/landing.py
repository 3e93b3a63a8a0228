"""CSV feed definitions for the warehouse's landing directory."""

from pyspark.sql import SparkSession

from tallywharf.sources.csv_files import CsvFeed, CsvFormat
from tallywharf.sources.stage import Stage


def dumps_feed(spark: SparkSession, root: str) -> CsvFeed:
    """Return the feed of headerless files with a single string column."""
    return CsvFeed(Stage(spark, root, "dumps", r".*\.csv"), "result string")


def uploads_feed(spark: SparkSession, root: str) -> CsvFeed:
    """Return the feed of manually entered person records, whose fields may be quoted."""
    schema = (
        "id bigint, first_name string, last_name string, remark string, entered_on date"
    )
    return CsvFeed(
        Stage(spark, root, "uploads", ".*week3_data.*"),
        schema,
        CsvFormat(header=True, quoted=True),
    )


def payment_exports_feed(spark: SparkSession, root: str) -> CsvFeed:
    """Return the feed of card payments, whose dates are month/day/year strings."""
    schema = "id bigint, payment_date string, card_type string, amount_spent bigint"
    return CsvFeed(Stage(spark, root, "payments"), schema, CsvFormat(header=True))


def transactions_feed(spark: SparkSession, root: str) -> CsvFeed:
    """Return the feed of timestamped transaction amounts, whose files vary widely in size."""
    schema = "date_time timestamp_ntz, trans_amount double"
    return CsvFeed(Stage(spark, root, "transactions"), schema, CsvFormat(header=True))


def file_bundles_feed(spark: SparkSession, root: str) -> CsvFeed:
    """Return the feed of exports in which each record contains an entire text file, including line breaks."""
    csv = CsvFormat(
        header=True,
        quoted=True,
        multi_line=True,
        empty_text=True,
        fractional_seconds=True,
    )
    return CsvFeed(
        Stage(spark, root),
        "file_path string, content string, modified_at timestamp_ntz",
        csv,
    )

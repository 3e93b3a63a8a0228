"""Reports that query staged files in place."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.operators.keywords import KeywordLookup
from tallywharf.scratch import materialize
from tallywharf.sources.csv_files import CsvFormat, split_fields
from tallywharf.sources.stage import Stage
from tallywharf.sources.table import Table, create_table_as

# Initial number of bytes to read per file for a preview.
_PREVIEW_BYTES = 1 << 16


def list_stage(stage: Stage) -> DataFrame:
    """List each file's relative ``name``, ``base_name`` and ``size`` in bytes."""
    return stage.files().selectExpr(
        "filename AS name", "split_part(filename, '/', -1) AS base_name", "size"
    )


def preview(
    stage: Stage,
    num_records: int = 5,
    width: int = 3,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Return the first ``width`` fields of up to ``num_records`` arbitrary records.

    Read the largest files first, increasing the file and byte limits exponentially until enough records are found.
    """
    files = materialize(stage.files(), "files")
    file_count, max_size = files.agg(F.count("*"), F.zeroifnull(F.max("size"))).first()
    for scale in (8**attempt for attempt in itertools.count()):
        sample_files = files.orderBy(F.desc("size"), "filename").limit(
            min(scale, file_count)
        )
        sample_files = sample_files.withColumn(
            "size", F.least("size", F.lit(scale * _PREVIEW_BYTES))
        )
        sample_df = materialize(
            csv_format.records(stage, sample_files)
            .select("filename", "record")
            .limit(num_records),
            "preview",
        )
        if sample_df.count() == num_records or (
            scale >= file_count and scale * _PREVIEW_BYTES >= max_size
        ):
            return split_fields(sample_df, width, csv_format)


def profile_lines(stage: Stage) -> DataFrame:
    """Count lines and files by top-level folder and number of comma-separated fields."""
    field_counts = stage.records().selectExpr(
        "filename", "CAST(size(split(record, ',')) AS bigint) AS field_count"
    )
    counts_by_file = field_counts.groupBy("filename", "field_count").count()
    folder = F.regexp_extract("filename", r"^([^/]*)/", 1).alias("folder")
    return counts_by_file.groupBy(folder, "field_count").agg(
        F.sum("count").alias("line_count"), F.count("*").alias("file_count")
    )


def find_keyword_files(
    stage: Stage, files: DataFrame, keywords: KeywordLookup
) -> DataFrame:
    """Return ``filename``, ``number_of_rows`` and ``keywords`` for ``files`` with data rows and a keyword in the path.

    Row counts exclude the header. Files that match no keyword are never opened.
    """
    matched_files = materialize(keywords.match(files, "filename"), "marked-files")
    row_counts = (
        stage.records(header=True, files=matched_files)
        .groupBy("filename")
        .agg(F.count("*").alias("number_of_rows"))
    )
    return row_counts.join(matched_files.drop("size"), "filename")


def record_keyword_files(stage: Stage, keywords: DataFrame, target: Table) -> DataFrame:
    """Write the names and row counts (excluding headers) of files whose path contains a keyword to ``target``."""
    matched_files = find_keyword_files(stage, stage.files(), KeywordLookup(keywords))
    return create_table_as(matched_files.drop("keywords"), target)

"""CSV parsing: positional fields, typed rows and per-record validation errors."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywharf.functions.evaluation import evaluate_once
from tallywharf.functions.parsing import parse_strictly
from tallywharf.functions.sql_text import quote_identifier, string_literal
from tallywharf.scratch import materialize, scratch_workspace
from tallywharf.sources import filesystem
from tallywharf.sources.stage import Stage, number_records

# Machine-generated exports: a header, optional double quotes (escaped by doubling) and timestamps without a time zone.
EXPORT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a stage's files.

    ``quoted`` allows fields enclosed in ``"``, with ``""`` as an escaped quote. Adding ``multi_line`` allows line
    breaks in quoted fields, in which case quotes must not appear anywhere else. ``empty_text`` reads a quoted empty
    field as an empty string instead of null. ``fractional_seconds`` allows up to six fractional digits in timestamps.
    """

    header: bool = False
    quoted: bool = False
    delimiter: str = ","
    multi_line: bool = False
    empty_text: bool = False
    fractional_seconds: bool = False

    def records(self, stage: Stage, files: DataFrame | None = None) -> DataFrame:
        """Read raw records with ``Stage.records`` using this format's options."""
        return stage.records(self.header, files, self.quoted and self.multi_line)


@dataclass(frozen=True)
class CsvFeed:
    """Staged CSV files whose fields map by position to the columns of ``schema``."""

    stage: Stage
    schema: str
    csv: CsvFormat = CsvFormat()

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read the whole stage, or only the given ``files``, and parse the records with ``parse_records``."""
        return parse_records(self.csv.records(self.stage, files), self.schema, self.csv)

    @contextmanager
    def parsed(self, files: DataFrame | None = None) -> Iterator[DataFrame]:
        """Temporarily materialize the result of ``read``, so a load can validate and write without parsing twice.

        The raw text is retained only for bad records.
        """
        with scratch_workspace(self.stage.spark, "csv-load") as materializer:
            yield materializer(
                self.read(files).withColumn(
                    "record", F.when(has_errors(), F.col("record"))
                ),
                "parsed",
            )


def scan_by_position(
    stage: Stage, width: int, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return each record's ``filename``, ``file_row_number`` and first ``width`` fields (see ``split_fields``)."""
    numbered = number_records(materialize(csv.records(stage), "records"))
    return split_fields(
        numbered.select("filename", "file_row_number", "record"), width, csv
    )


def split_fields(records: DataFrame, width: int, csv: CsvFormat) -> DataFrame:
    """Replace ``record`` with its first ``width`` fields, starting at ``field_1``. Empty and missing fields are null."""
    return _with_fields(records, width, csv).drop("record", "fits")


def parse_records(records: DataFrame, schema: str, csv: CsvFormat) -> DataFrame:
    """Parse each record, mapping its fields by position to the columns of ``schema``.

    Adds a ``row`` struct, in which empty, missing and invalid fields are null, and an ``errors`` array. The array is
    empty for a valid record. It contains only ``field_count`` if the number of fields is wrong, and otherwise the name
    of each column with an invalid value.
    """
    columns = StructType.fromDDL(schema)
    field_mapping = list(zip(_field_names(len(columns)), columns, strict=True))
    values = (
        parse_strictly(F.col(field), column.dataType, csv.fractional_seconds)
        for field, column in field_mapping
    )
    row = F.struct(
        *(value.alias(name) for value, name in zip(values, columns.names, strict=True))
    )
    error_exprs = ", ".join(
        f"IF({field} IS NOT NULL AND row.{quote_identifier(column.name)} IS NULL, "
        f"array({string_literal(column.name)}), array())"
        for field, column in field_mapping
    )
    typed = _with_fields(records, len(columns), csv).select("*", evaluate_once(row=row))
    return typed.select(
        *records.columns,
        "row",
        evaluate_once(errors=f"IF(fits, concat({error_exprs}), array('field_count'))"),
    )


def has_errors() -> Column:
    """Return a predicate that is true for parsed records with at least one error."""
    return F.expr("size(errors) > 0")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return ``filename``, ``file_row_number``, ``rejected_record`` and ``errors`` for each bad record.

    ``parsed`` must be materialized.
    """
    rejected = number_records(parsed, keep=has_errors())
    return rejected.selectExpr(
        "filename", "file_row_number", "record AS rejected_record", "errors"
    )


def explode_errors(parsed: DataFrame) -> DataFrame:
    """Explode ``bad_records`` into one row per ``error``."""
    return bad_records(parsed).selectExpr(
        "filename", "file_row_number", "explode(errors) AS error", "rejected_record"
    )


def count_records_by_file(parsed: DataFrame) -> DataFrame:
    """Count ``records`` and ``bad_records`` per file. Files with no records are omitted."""
    return parsed.groupBy("filename").agg(
        F.count("*").alias("records"), F.count_if(has_errors()).alias("bad_records")
    )


def read_exports(
    spark: SparkSession, paths: Sequence[str], schema: str, multi_line: bool = False
) -> DataFrame:
    """Read the given files or directories in FAILFAST mode, so the first malformed record fails the job.

    An empty field is null and ``""`` is an empty string. ``multi_line`` allows line breaks inside quotes, but makes
    the files non-splittable.
    """
    # Any non-default nullValue lets Spark distinguish a quoted empty string from an empty field.
    reader = spark.read.schema(schema).options(
        **EXPORT_OPTIONS, nullValue="\0", multiLine=multi_line, mode="FAILFAST"
    )
    return reader.csv([filesystem.escape_glob(path) for path in paths])


def _field_names(width: int) -> list[str]:
    return [f"field_{position}" for position in range(1, width + 1)]


def _with_fields(records: DataFrame, width: int, csv: CsvFormat) -> DataFrame:
    """Add each record's first ``width`` fields and a ``fits`` flag that is true if its field count equals ``width``."""
    delimiter, fields = re.escape(csv.delimiter), [
        f"get(parts, {index})" for index in range(width)
    ]
    if csv.quoted:
        # Possessive quantifiers match a field of any length without recursion.
        field = rf'(?s)\G("(?:[^"]++|"")*+"|.*?){delimiter}'
        parts = F.regexp_extract_all(
            F.concat("record", F.lit(csv.delimiter)), F.lit(field)
        )
        fields = [
            _unquote(f"nullif({part}, '')") if csv.empty_text else _unquote(part)
            for part in fields
        ]
    else:
        parts = F.split("record", delimiter, width + 1)
    if not (csv.quoted and csv.empty_text):
        fields = [f"nullif({field}, '')" for field in fields]
    aliased = (
        f"{field} AS {name}"
        for field, name in zip(fields, _field_names(width), strict=True)
    )
    return records.select("*", evaluate_once(parts=parts)).selectExpr(
        *records.columns, *aliased, f"size(parts) = {width} AS fits"
    )


def _unquote(field: str) -> str:
    return f"""IF({field} LIKE '"%"', replace(substring({field}, 2, length({field}) - 2), '""', '"'), {field})"""

"""Infer the merged schema of Parquet files and align their columns to a target schema by name."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType, TimestampType

from tallywharf.functions.sql_text import quote_identifier
from tallywharf.sources import filesystem

# When a column's type differs between files, widen it to the narrowest common type among bigint, double and string.
_COMMON_TYPE = """
    CASE WHEN size(types) = 1 THEN types[0]
         WHEN forall(types, type -> type IN ('tinyint', 'smallint', 'int', 'bigint')) THEN 'bigint'
         WHEN forall(types, type -> type IN ('tinyint', 'smallint', 'int', 'float', 'double')) THEN 'double'
         ELSE 'string' END
"""


def infer_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``type``, ``nullable`` and ``order_id`` for each column in the files under ``paths``.

    Executors read only the file footers. Unlike Spark's schema merging, which marks every column nullable, a column is
    nullable only if it is optional in or missing from at least one file. Column names are matched case-insensitively.
    """
    footers = filesystem.list_files(spark, paths).mapInArrow(
        _read_footers,
        "column_name string, type string, required boolean, position bigint",
    )
    columns = footers.groupBy(F.lower("column_name")).agg(
        F.max("column_name").alias("column_name"),
        F.collect_set("type").alias("types"),
        F.count_if("required").alias("required_by"),
        F.count_if(F.col("position") == 0).alias("first_in"),
        F.min("position").alias("position"),
    )
    # Unpartitioned windows are safe with one row per column. Each file has exactly one first column, so summing
    # first_in gives the file count.
    file_count = F.sum("first_in").over(Window.partitionBy())
    order_id = F.row_number().over(Window.orderBy("position", "column_name")) - 1
    return columns.select(
        "column_name",
        F.expr(_COMMON_TYPE).alias("type"),
        (F.col("required_by") < file_count).alias("nullable"),
        order_id.cast("bigint").alias("order_id"),
    )


def to_struct_type(schema_df: DataFrame) -> StructType:
    """Convert the output of ``infer_schema`` to a ``StructType``."""
    columns = sorted(schema_df.collect(), key=lambda column: column.order_id)
    return StructType.fromDDL(
        ", ".join(
            f"{quote_identifier(column.column_name)} {column.type}"
            for column in columns
        )
    )


def align_to_schema(
    df: DataFrame, schema: StructType, *leading_cols: Column
) -> DataFrame:
    """Select ``leading_cols``, followed by the columns of ``df`` cast and ordered to match ``schema``.

    Column names are matched case-insensitively. Missing columns are null.
    """
    source_names = {name.lower(): name for name in df.columns}
    if len(source_names) < len(df.columns):
        raise ValueError(f"some columns differ only in case: {df.columns}")
    columns = []
    for field in schema:
        name = source_names.get(field.name.lower())
        columns.append(
            F.expr("NULL" if name is None else quote_identifier(name))
            .cast(field.dataType)
            .alias(field.name)
        )
    return df.select(*leading_cols, *columns)


def read_file_set(spark: SparkSession, path: str, nested: bool = False) -> DataFrame:
    """Read a file or directory with schema merging. Column types must match across files.

    With ``nested``, subdirectories are read recursively and partition discovery is disabled.
    """
    try:
        return spark.read.options(mergeSchema=True, recursiveFileLookup=nested).parquet(
            filesystem.escape_glob(path)
        )
    except AnalysisException as error:
        if error.getCondition() == "COLUMN_ALREADY_EXISTS":
            raise ValueError(f"some columns differ only in case: {path}") from error
        raise


def scan_fields(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the fields of ``schema`` from the files at ``path``, cast to their declared types. Missing fields are null."""
    return align_to_schema(
        read_file_set(spark, path),
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def scan_with_file_metadata(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read ``root`` like ``scan_fields``, but recursively, prepending ``folder``, ``filename`` and ``file_row_number``.

    Paths are relative to ``root``. Row numbers are 1-based and come from the Parquet reader, so they need no shuffle
    and are unaffected by filters.
    """
    filename = filesystem.relative_name(spark, root)
    folder = F.regexp_extract(filename, "(?s)^(.*)/", 1).alias("folder")
    row_number = F.expr("_metadata.row_index + 1 AS file_row_number")
    df = read_file_set(spark, root, nested=True)
    return align_to_schema(
        df, StructType.fromDDL(schema), folder, filename.alias("filename"), row_number
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            fs, root = filesystem.open_filesystem(file["root"])
            parquet_schema = pq.read_metadata(
                f"{root}/{file['name']}".rstrip("/"), filesystem=fs
            ).schema
            # Arrow reads legacy INT96 timestamps as timezone-naive, whereas Spark reads them as TimestampType.
            int96_columns = {
                column.path
                for column in parquet_schema
                if column.physical_type == "INT96"
            }
            arrow_schema = parquet_schema.to_arrow_schema()
            spark_types = [
                (
                    TimestampType()
                    if field.name in int96_columns
                    else from_arrow_type(field.type, prefer_timestamp_ntz=True)
                )
                for field in arrow_schema
            ]
            yield pa.record_batch(
                {
                    "column_name": arrow_schema.names,
                    "type": [data_type.simpleString() for data_type in spark_types],
                    "required": [not field.nullable for field in arrow_schema],
                    "position": list(range(len(arrow_schema))),
                }
            )

"""Create tables from Parquet files, load them by column name, and insert, update and nest rows."""

import functools
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import string_literal
from tallywharf.operators.flatten import nest_rows
from tallywharf.operators.row_edits import insert_with_length_check, update_where
from tallywharf.scratch import materialize, scratch_path
from tallywharf.sources.parquet_files import infer_schema, scan_fields, to_struct_type
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import read_table, table_path

CONTACT_COLUMNS = (
    "employee_id BIGINT, first_name VARCHAR(50), last_name VARCHAR(50), "
    "email VARCHAR(50), job_title VARCHAR(50), alias VARCHAR(50)"
)


def create_from_template(paths: Sequence[str], target: Table) -> DataFrame:
    """Create or replace ``target`` as an empty table with the files' inferred schema; return the column definitions."""
    columns = materialize(infer_schema(target.spark, paths), "columns")
    target.create(to_struct_type(columns))
    return columns


def copy_by_name(
    paths: Sequence[str], target: Table, label: str | None = None
) -> DataFrame:
    """Append Parquet datasets to ``target`` in a single write, matching columns by name; return the target.

    Files under one path must have consistent types. Across paths, columns may differ in case, order, type and presence.
    """
    schema = target.read().schema
    target.append(
        functools.reduce(
            DataFrame.union, (scan_fields(target.spark, path, schema) for path in paths)
        ),
        label,
    )
    return target.read()


def update_table(
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    initial: DataFrame | None = None,
) -> DataFrame:
    """Update a stored table atomically: readers and restarted jobs see either all the old rows or all the new rows.

    If the table doesn't exist yet, it is seeded from ``initial``.
    """
    df = table.read() if initial is None or table.exists() else initial
    return create_table_as(update_where(df, condition, assignments), table)


def create_and_insert(
    df: DataFrame, table_name: str, schema_ddl: str, location: str, reject_table: Table
) -> DataFrame:
    """Insert ``df`` into a typed catalog table, creating it if it doesn't exist; return that table.

    Rows with a string that exceeds its column's length limit are appended to ``reject_table`` instead.
    """
    spark = df.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet LOCATION {string_literal(location)}"
    )
    reject_table.append(insert_with_length_check(df, table_name))
    return spark.table(table_name)


def scan_parquet_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected fields directly from the employee Parquet files, casting the ID to a string ``employee_code``."""
    string_columns = (
        "employee_id",
        "first_name",
        "last_name",
        "email",
        "dept",
        "job_title",
    )
    schema_ddl = ", ".join(
        ["id bigint", *(f"{name} string" for name in string_columns)]
    )
    employees = scan_fields(spark, table_path(data_dir, "employees"), schema_ddl)
    return employees.withColumnRenamed("employee_id", "employee_code")


def infer_parquet_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the merged schema of both boundary point datasets; return its column definitions."""
    paths = [
        table_path(data_dir, name) for name in ("region_points", "constituency_points")
    ]
    return create_from_template(paths, Table.temporary(spark, "boundary_points"))


def insert_with_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a contacts table with the employees whose values fit its 50-character string columns."""
    employees = read_table(spark, data_dir, "employees")
    contacts = employees.select(
        "employee_id", "first_name", "last_name", "email", "job_title"
    )
    name = f"contacts_{uuid.uuid4().hex}"
    location = scratch_path(spark, "contacts")
    try:
        return create_and_insert(
            contacts,
            name,
            CONTACT_COLUMNS,
            location,
            Table.temporary(spark, "refused_contacts"),
        )
    finally:
        # The data files exist only for the application's lifetime, and the catalog entry must not outlive them.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def bulk_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign all Dispatch employees to Marketing and return the stored table."""
    table = Table.temporary(spark, "employees")
    employees = read_table(spark, data_dir, "employees")
    return update_table(
        table,
        F.col("dept") == "Dispatch",
        {"dept": F.lit("Marketing")},
        initial=employees,
    )


def nest_employees_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per department, job title and country, with its ``headcount`` and a nested ``members`` array."""
    group_keys = ["dept", "job_title", "country"]
    member_fields = ["employee_id", "first_name", "last_name"]
    return nest_rows(
        read_table(spark, data_dir, "employees"),
        group_keys,
        member_fields,
        "headcount",
        "members",
    )

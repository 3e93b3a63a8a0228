"""Warehouse input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallywharf.sources import filesystem

_STAFF_FIELDS = "title string, first_name string, last_name string, email string, dept string, job_title string, country string"
_POINT_FIELDS = (
    "sequence_num bigint, longitude double, latitude double, landmass bigint"
)

SCHEMAS = {
    "stage_files": "file_path string, modified_at timestamp_ntz, content string",
    "file_keywords": "keyword string",
    "monarch_files": "file_path string, content string",
    "employees": f"employee_id bigint, {_STAFF_FIELDS}",
    "employee_changes": (
        "change_id bigint, changed_at timestamp_ntz, op string, employee_id bigint, "
        f"set_column string, new_value string, new_row struct<{_STAFF_FIELDS}>"
    ),
    "change_deliveries": "change_id bigint, arrived_at timestamp_ntz",
    "region_points": f"nation_or_region_name string, type string, {_POINT_FIELDS}",
    "constituency_points": f"constituency_name string, {_POINT_FIELDS}",
    "query_history": (
        "query_id string, query_text string, role_name string, user_name string, "
        "warehouse_name string, start_time timestamp_ntz"
    ),
    "access_history": (
        "query_id string, logged_at timestamp_ntz, "
        "base_objects_accessed array<struct<object_id string, object_name string, column_names array<string>>>, "
        "objects_modified array<struct<object_id string, object_name string>>"
    ),
    "tag_assignments": (
        "assignment_id bigint, assigned_at timestamp_ntz, op string, domain string, "
        "object_id string, column_name string, tag_name string, tag_value string"
    ),
    "auth_matrix": "role_name string, allowed_tag_value string",
    "payments": "id bigint, payment_date timestamp_ntz, card_type string, amount_spent bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.escape_glob(table_path(data_dir, name))
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files."""
    # The streaming file source rejects a single-file path but accepts a glob matching either a file or a directory.
    pattern = table_path(filesystem.escape_glob(data_dir), f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**filesystem.STREAM_OPTIONS)
        .parquet(pattern)
    )

"""Reports on catalog tags."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.operators.masking import CLEARANCE_TAG
from tallywharf.operators.tags import (
    get_current_tags,
    find_invalid_assignments,
    lookup_tag,
    build_tag_periods,
    filter_tags_by_name,
)
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import read_table

# Tags for column masking and table classification, and the highest security classification.
DATA_TAG = "sensitive_data_tag"
LEVEL_TAG = "sensitive_level_tag"
CLASS_TAG = "security_class"
TOP_SECRET = "Level Super Secret A+++++++"

# Allowed values for each restricted tag.
ALLOWED_VALUES = {
    LEVEL_TAG: ("LEVEL_1", "LEVEL_2"),
    CLEARANCE_TAG: ("LEVEL_0", "LEVEL_1", "LEVEL_2"),
}


def read_catalog_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags currently assigned to catalog objects."""
    return get_current_tags(read_table(spark, data_dir, "tag_assignments"))


def current_tag_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the current tags for each table, column, schema and role."""
    return create_table_as(
        read_catalog_tags(spark, data_dir), Table.temporary(spark, "tag_references")
    )


def tag_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tag value with its validity period; gaps show when an object was unprotected."""
    return build_tag_periods(read_table(spark, data_dir, "tag_assignments"))


def invalid_tag_values(
    spark: SparkSession,
    data_dir: str,
    allowed_values: Mapping[str, Sequence[str]] = ALLOWED_VALUES,
) -> DataFrame:
    """Return historical and current assignments whose value isn't allowed for the tag."""
    return find_invalid_assignments(
        read_table(spark, data_dir, "tag_assignments"), allowed_values
    )


def lookup_role_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query in the query history with its role's current clearance."""
    queries = read_table(spark, data_dir, "query_history").select(
        "query_id", "role_name"
    )
    return lookup_tag(
        queries,
        "role_name",
        read_catalog_tags(spark, data_dir),
        "ROLE",
        CLEARANCE_TAG,
        "clearance",
    )


def masking_policy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns that have both masking tags and are therefore subject to two masking policies."""
    masking_tags = filter_tags_by_name(
        read_catalog_tags(spark, data_dir), "COLUMN", DATA_TAG, LEVEL_TAG
    )
    tags_by_column = masking_tags.groupBy("object_id", "column_name").agg(
        F.expr(f"max(IF(tag_name = '{DATA_TAG}', tag_value, NULL)) AS data_tag_value"),
        F.expr(
            f"max(IF(tag_name = '{LEVEL_TAG}', tag_value, NULL)) AS level_tag_value"
        ),
        F.max("assigned_at").alias("last_assigned_at"),
        F.count("*").alias("policies"),
    )
    return tags_by_column.filter("column_name IS NOT NULL AND policies > 1").drop(
        "policies"
    )

"""Publish the employees table and its change log with role-based masking."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier
from tallywharf.operators.masking import (
    ClearancePolicy,
    AllowlistPolicy,
    MatrixPolicy,
    ParsedLevelPolicy,
    Policy,
    TableMasks,
    mask_updates,
)
from tallywharf.operators.tags import filter_tags_by_name
from tallywharf.plans.tagging import DATA_TAG, LEVEL_TAG, read_catalog_tags
from tallywharf.scratch import scratch_path
from tallywharf.session import run_concurrently
from tallywharf.sources.table import Table, create_table_as
from tallywharf.sources.warehouse import read_table

STAFF_OBJECT_ID = "obj_1"
ROLES = ("SYSADMIN", "FOO1", "FOO2", "AUDITOR")

logger = logging.getLogger(__name__)


def publish_views(masks: TableMasks, name: str) -> DataFrame:
    """Create or replace the temporary view ``<name>_as_<role>`` for each role; return their union with ``role_name``."""
    views = {role: masks.seen_by(role) for role in masks.roles}
    if len({role.lower() for role in views}) < len(views):
        raise ValueError(
            f"roles that differ only in case would share a view: {masks.roles}"
        )
    for role, view in views.items():
        view.createOrReplaceTempView(quote_identifier(f"{name}_as_{role}"))
    return _union_by_role(views)


def publish_copies(masks: TableMasks, output_dir: str) -> DataFrame:
    """Create or replace the table ``<output_dir>/<role>`` for each role; return their union with ``role_name``."""
    if masks.conflicts:
        logger.warning(
            "hidden from every role because they fall under two policies: %s",
            ", ".join(masks.conflicts),
        )
    spark = masks.table.sparkSession
    writes = (
        partial(
            create_table_as, masks.seen_by(role), Table(spark, f"{output_dir}/{role}")
        )
        for role in masks.roles
    )
    return _union_by_role(
        dict(zip(masks.roles, run_concurrently(spark, *writes), strict=True))
    )


def count_visible_columns(
    roles: DataFrame, column_tags: DataFrame, policy: AllowlistPolicy
) -> DataFrame:
    """Count the tagged columns that are visible and masked under ``policy`` for each distinct ``role_name``.

    Column counts are pre-aggregated by tag value, so each role joins only to the values it is granted.
    """
    counts_by_value = column_tags.groupBy("tag_value").count()
    granted_counts = policy.grants().join(counts_by_value, "tag_value")
    visible_counts = granted_counts.groupBy("role_name").agg(
        F.sum("count").alias("visible_columns")
    )
    total_columns = counts_by_value.agg(F.zeroifnull(F.sum("count"))).scalar()
    counts_by_role = roles.join(visible_counts, "role_name", "left").fillna(
        {"visible_columns": 0}
    )
    return counts_by_role.withColumn(
        "masked_columns", total_columns - F.col("visible_columns")
    )


def mask_by_matrix(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Publish an employees view per role, masking tagged columns unless the permission matrix grants access."""
    bindings = {DATA_TAG: load_matrix_policy(spark, data_dir)}
    return _publish_staff_views(spark, data_dir, bindings, roles, "employees_by_matrix")


def mask_by_clearance(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Publish an employees view per role, masking columns whose sensitivity level the role isn't cleared for."""
    bindings = {LEVEL_TAG: ClearancePolicy(read_catalog_tags(spark, data_dir))}
    return _publish_staff_views(
        spark, data_dir, bindings, roles, "employees_by_clearance"
    )


def mask_by_parsed_level(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Publish an employees view per role, masking columns whose numeric level exceeds the role's."""
    bindings = {LEVEL_TAG: ParsedLevelPolicy(read_catalog_tags(spark, data_dir))}
    return _publish_staff_views(spark, data_dir, bindings, roles, "employees_by_level")


def apply_tag_policies(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ROLES,
    bindings: Mapping[str, Policy] | None = None,
) -> DataFrame:
    """Write a masked copy of the employees table per role, using both the matrix and clearance policies by default."""
    tags = read_catalog_tags(spark, data_dir)
    if bindings is None:
        bindings = {
            DATA_TAG: load_matrix_policy(spark, data_dir),
            LEVEL_TAG: ClearancePolicy(tags),
        }
    masks = TableMasks(
        read_table(spark, data_dir, "employees"), STAFF_OBJECT_ID, tags, bindings, roles
    )
    return publish_copies(masks, scratch_path(spark, "masked_employees"))


def mask_change_log(
    spark: SparkSession, data_dir: str, role: str = "FOO1"
) -> DataFrame:
    """Return the employee change log's UPDATE records, masking values the permission matrix denies to ``role``."""
    change_log = read_table(spark, data_dir, "employee_changes")
    updates = change_log.filter("op = 'UPDATE'").drop("op", "new_row").distinct()
    tags = read_catalog_tags(spark, data_dir)
    policy = load_matrix_policy(spark, data_dir)
    return mask_updates(updates, STAFF_OBJECT_ID, tags, DATA_TAG, policy, role)


def column_visibility_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visible and masked protected columns per policy for each role in the query history."""
    tags = read_catalog_tags(spark, data_dir)
    roles = (
        read_table(spark, data_dir, "query_history")
        .select("role_name")
        .dropna()
        .distinct()
    )
    policies = {
        "matrix": (DATA_TAG, load_matrix_policy(spark, data_dir)),
        "clearance": (LEVEL_TAG, ClearancePolicy(tags)),
    }
    counts = (
        count_visible_columns(
            roles, filter_tags_by_name(tags, "COLUMN", tag), policy
        ).withColumn("policy", F.lit(name))
        for name, (tag, policy) in policies.items()
    )
    return reduce(DataFrame.union, counts).select(
        "role_name", "policy", "visible_columns", "masked_columns"
    )


def load_matrix_policy(spark: SparkSession, data_dir: str) -> MatrixPolicy:
    """Build a masking policy from the warehouse's permission matrix."""
    return MatrixPolicy(read_table(spark, data_dir, "auth_matrix"))


def _publish_staff_views(
    spark: SparkSession,
    data_dir: str,
    bindings: Mapping[str, Policy],
    roles: Sequence[str],
    name: str,
) -> DataFrame:
    employees = read_table(spark, data_dir, "employees")
    tags = read_catalog_tags(spark, data_dir)
    return publish_views(
        TableMasks(
            employees, STAFF_OBJECT_ID, tags, bindings, roles, skip_non_text=True
        ),
        name,
    )


def _union_by_role(dfs_by_role: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(role).alias("role_name"), "*")
            for role, df in dfs_by_role.items()
        ),
    )

"""Derive tags on tables, columns, schemas and roles from the tag assignment log.

A *tag key* (``TAG_KEYS``) identifies one tag name on one object. A tag is current if the latest assignment for its key,
ordered by (assigned_at, assignment_id), is a SET.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import string_literal
from tallywharf.operators.skew import materialized_lookup_join
from tallywharf.operators.timeline import Timeline

TAG_KEYS = ("domain", "object_id", "column_name", "tag_name")


def get_latest_assignments(assignments: DataFrame) -> DataFrame:
    """Return the latest assignment per tag key, whether it sets or unsets the tag. Supports streaming input."""
    latest = F.max(F.struct("assigned_at", "assignment_id", "op", "tag_value"))
    return (
        assignments.groupBy(*TAG_KEYS)
        .agg(latest.alias("last"))
        .select(*TAG_KEYS, "last.*")
    )


def get_current_tags(assignments: DataFrame) -> DataFrame:
    """Return the tag key, ``tag_value`` and ``assigned_at`` of each tag that is currently set."""
    return (
        get_latest_assignments(assignments)
        .filter("op = 'SET'")
        .select(*TAG_KEYS, "tag_value", "assigned_at")
    )


def build_tag_periods(assignments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per SET, from ``valid_from`` to the key's next assignment (``valid_to``)."""
    timeline = Timeline(assignments, TAG_KEYS, ["assigned_at", "assignment_id"])
    periods = timeline.next_values(
        timeline.rows, TAG_KEYS, {"valid_to": F.col("assigned_at")}
    ).filter("op = 'SET'")
    return periods.selectExpr(
        "assignment_id", *TAG_KEYS, "tag_value", "assigned_at AS valid_from", "valid_to"
    )


def filter_tags_by_name(tags: DataFrame, domain: str, *tag_names: str) -> DataFrame:
    """Filter by domain and tag name. For current tags, the predicate is pushed down to the assignment log scan."""
    name_literals = ", ".join(map(string_literal, tag_names)) or "NULL"
    return tags.filter(
        f"domain = {string_literal(domain)} AND tag_name IN ({name_literals})"
    )


def filter_table_tags_by_value(tags: DataFrame, tag_value: str) -> DataFrame:
    """Return the table tags whose value equals ``tag_value``, regardless of tag name."""
    return tags.filter(f"domain = 'TABLE' AND tag_value = {string_literal(tag_value)}")


def lookup_tag(
    df: DataFrame,
    id_col: str,
    tags: DataFrame,
    domain: str,
    tag_name: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the tag's value for the table, schema or role in ``id_col``, or null if untagged."""
    tag_values = (
        filter_tags_by_name(tags, domain, tag_name)
        .select("object_id", "tag_value")
        .toDF(id_col, output_col)
    )
    return materialized_lookup_join(df, tag_values, [id_col], "left")


def find_invalid_assignments(
    assignments: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return SETs with a disallowed value, flagged with ``is_current``. Tags without an allowlist accept any value."""
    constrained = assignments.filter(F.col("tag_name").isin(*allowed_values))
    is_allowed = " OR ".join(
        f"tag_name = {string_literal(tag)} AND tag_value <=> {string_literal(value)}"
        for tag, values in allowed_values.items()
        for value in values
    )
    invalid = constrained.filter(f"op = 'SET' AND NOT ({is_allowed or 'false'})")
    latest = get_latest_assignments(constrained).selectExpr(
        "assignment_id", "true AS is_current"
    )
    flagged = invalid.join(latest, "assignment_id", "left").fillna(
        {"is_current": False}
    )
    return flagged.select("assignment_id", *TAG_KEYS, "tag_value", "is_current")

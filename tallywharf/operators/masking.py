"""Tag-based column masking. Policies are bound to tags, so tagging a column is enough to protect it.

Masking transforms data; it is not access control. Use it to publish views and copies for users who are not allowed to
read the source.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywharf.functions.sql_text import quote_identifier, string_literal
from tallywharf.operators.skew import lookup_join
from tallywharf.operators.tags import lookup_tag, filter_tags_by_name

MASK = "*********"
CLEARANCE_TAG = "role_clearance_tag"

# The column levels that each clearance grants access to when using the fixed list of levels.
LEVELS_BY_CLEARANCE = {"LEVEL_1": ["LEVEL_1"], "LEVEL_2": ["LEVEL_1", "LEVEL_2"]}

# Defaults for levels that can't be parsed. They fail closed, so a mistake masks data instead of exposing it.
UNKNOWN_ROLE_LEVEL = 0
UNKNOWN_COLUMN_LEVEL = 999


def parse_level(column: str, default: int) -> Column:
    """Parse the number from a tag value like ``LEVEL_7``, falling back to ``default``."""
    digits = (
        f"regexp_extract(trim(split_part({column}, '_', 2)), r'\\A\\d{{1,38}}\\z', 0)"
    )
    return F.expr(f"coalesce(try_cast({digits} AS decimal(38,0)), {default})")


class Policy(ABC):
    """A rule that decides which roles may see which tag values, without hard-coding roles or columns."""

    masks_null = False

    @abstractmethod
    def judge(self, requests: DataFrame) -> DataFrame:
        """Add a non-null ``allowed`` column to rows that have ``role_name`` and ``tag_value``."""


class AllowlistPolicy(Policy):
    """A policy defined by an explicit list of grants."""

    @abstractmethod
    def grants(self) -> DataFrame:
        """Return the distinct allowed pairs of ``role_name`` and ``tag_value``."""

    def judge(self, requests: DataFrame) -> DataFrame:
        grants_df = self.grants().withColumn("allowed", F.lit(True))
        return requests.join(grants_df, ["role_name", "tag_value"], "left").fillna(
            {"allowed": False}
        )


@dataclass(frozen=True)
class MatrixPolicy(AllowlistPolicy):
    """Allows the pairs of ``role_name`` and ``allowed_tag_value`` in an access matrix. Also masks null values."""

    matrix: DataFrame
    masks_null = True

    def grants(self) -> DataFrame:
        return (
            self.matrix.selectExpr("role_name", "allowed_tag_value AS tag_value")
            .dropna()
            .distinct()
        )


@dataclass(frozen=True)
class ClearancePolicy(AllowlistPolicy):
    """Allows the levels that ``LEVELS_BY_CLEARANCE`` lists for the role's clearance in the current ``tags``."""

    tags: DataFrame

    def grants(self) -> DataFrame:
        levels_map = F.create_map(
            *(F.lit(part) for entry in LEVELS_BY_CLEARANCE.items() for part in entry)
        )
        allowed_level = F.explode(F.try_element_at(levels_map, "tag_value")).alias(
            "tag_value"
        )
        return filter_tags_by_name(self.tags, "ROLE", CLEARANCE_TAG).select(
            F.expr("object_id AS role_name"), allowed_level
        )


@dataclass(frozen=True)
class ParsedLevelPolicy(Policy):
    """Compares numeric levels parsed from values like ``LEVEL_7``, so new levels require no policy change."""

    tags: DataFrame

    def judge(self, requests: DataFrame) -> DataFrame:
        clearance_df = lookup_tag(
            requests, "role_name", self.tags, "ROLE", CLEARANCE_TAG, "_clearance"
        )
        allowed = parse_level("_clearance", UNKNOWN_ROLE_LEVEL) >= parse_level(
            "tag_value", UNKNOWN_COLUMN_LEVEL
        )
        return clearance_df.withColumn("allowed", allowed).drop("_clearance")


class TableMasks:
    """Per-role column masks for a table, derived from its current tags and the tag-to-policy ``bindings``.

    Policy decisions, one per role, column and bound tag, are collected once. Masking is then a plain projection, and
    fully masked columns are pruned from the scan. A column with multiple policies is a conflict and masked for all
    roles. Only string columns can be masked: a policy on any other column raises ``ValueError``, or is skipped if
    ``skip_non_text`` is set.
    """

    def __init__(
        self,
        table: DataFrame,
        object_id: str,
        tags: DataFrame,
        bindings: Mapping[str, Policy],
        roles: Sequence[str],
        skip_non_text: bool = False,
    ) -> None:
        self.table = table
        self.roles = list(dict.fromkeys(roles))
        string_cols = [
            name for name, data_type in table.dtypes if data_type == "string"
        ]
        columns_sql = (
            ", ".join(
                map(string_literal, string_cols if skip_non_text else table.columns)
            )
            or "NULL"
        )
        column_tags = tags.filter(f"column_name IN ({columns_sql})")
        decision_dfs = [
            _evaluate_policy(column_tags, object_id, tag, policy, self.roles)
            for tag, policy in bindings.items()
        ]
        decisions = (
            reduce(DataFrame.union, decision_dfs).collect() if decision_dfs else []
        )

        if non_string_cols := {decision.column_name for decision in decisions} - set(
            string_cols
        ):
            raise ValueError(
                f"a masking policy takes only text columns: {sorted(non_string_cols)}"
            )
        policy_counts = Counter(
            (decision.role_name, decision.column_name) for decision in decisions
        )
        self.conflicts = sorted(
            {column for (_, column), count in policy_counts.items() if count > 1}
        )
        # Maps each role to its masked columns, and each column to whether its nulls are masked too.
        self._hidden: dict[str, dict[str, bool]] = {
            role: dict.fromkeys(self.conflicts, True) for role in roles
        }
        for role, column, tag, allowed in decisions:
            if not allowed:
                self._hidden[role].setdefault(column, bindings[tag].masks_null)

    def seen_by(self, role: str) -> DataFrame:
        """Return the table with the masks for ``role`` applied."""
        masked_cols = self._hidden[role]
        return self.table.withColumns(
            {
                name: F.expr(_mask_sql(name, masks_null))
                for name, masks_null in masked_cols.items()
            }
        )


def mask_updates(
    updates: DataFrame,
    object_id: str,
    tags: DataFrame,
    tag: str,
    policy: Policy,
    role: str,
) -> DataFrame:
    """Mask ``new_value`` in a table's UPDATE statements where ``policy`` denies ``role`` access to ``set_column``."""
    decisions_df = _evaluate_policy(tags, object_id, tag, policy, [role]).selectExpr(
        "column_name AS set_column", "allowed"
    )
    new_value = F.expr(
        f"IF(NOT allowed, {_mask_sql('new_value', policy.masks_null)}, new_value)"
    )
    joined_df = lookup_join(updates, decisions_df.dropna(), ["set_column"], "left")
    return joined_df.withColumn("new_value", new_value).drop("allowed")


def _evaluate_policy(
    tags: DataFrame, object_id: str, tag: str, policy: Policy, roles: list[str]
) -> DataFrame:
    """Evaluate whether each role is ``allowed`` to see each of the table's columns that has ``tag``."""
    column_tags = filter_tags_by_name(tags, "COLUMN", tag).filter(
        f"object_id = {string_literal(object_id)}"
    )
    requests = column_tags.withColumn("role_name", F.explode(F.lit(roles)))
    return policy.judge(requests).select(
        "role_name", "column_name", "tag_name", "allowed"
    )


def _mask_sql(column: str, masks_null: bool) -> str:
    return (
        f"'{MASK}'"
        if masks_null
        else f"IF({quote_identifier(column)} IS NULL, NULL, '{MASK}')"
    )

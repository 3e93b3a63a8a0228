"""Rank reads of sensitive tables by how far they deviate from the user's usual access pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywharf.operators.access_log import extract_table_reads
from tallywharf.operators.ordering import number_rows
from tallywharf.operators.skew import lookup_join
from tallywharf.operators.tags import filter_table_tags_by_value
from tallywharf.plans.audit import read_audit_logs
from tallywharf.plans.tagging import TOP_SECRET, read_catalog_tags
from tallywharf.scratch import materialize

# Weight, in reads, of the global prior that smooths each user's baseline, so new users are scored like the average user.
PRIOR_READS = 5


def score_reads(
    access_log: DataFrame, queries: DataFrame, monitored_tables: DataFrame
) -> DataFrame:
    """Score and rank every read of the tables whose ``object_id`` is in ``monitored_tables``, most anomalous first.

    A user's baseline is the smoothed distribution of their other reads, of any table, by table and by hour of day.
    ``table_surprise`` and ``hour_surprise`` are the negative log2 of those probabilities, and ``score`` is their sum,
    so each extra point means half as likely. Queries with a null user name are grouped as a single user.
    """
    query_details = queries.selectExpr(
        "query_id", "user_name", "role_name", "start_time", "hour(start_time) AS hour"
    )
    reads = materialize(
        extract_table_reads(access_log).join(query_details, "query_id").distinct(),
        "reads",
    )
    scored = lookup_join(
        reads, monitored_tables.select("object_id"), ["object_id"], "left_semi"
    )
    group_keys_by_metric = {
        "user_reads": ["user_name"],
        "user_table_reads": ["user_name", "object_id"],
        "user_hour_reads": ["user_name", "hour"],
        "table_reads": ["object_id"],
        "hour_reads": ["hour"],
    }
    for metric, keys in group_keys_by_metric.items():
        scored = lookup_join(
            scored, reads.groupBy(*keys).agg(F.count("*").alias(metric)), keys
        )

    total_reads = reads.count()
    for dimension in ("table", "hour"):
        prior = f"{PRIOR_READS} * {dimension}_reads / {total_reads}"
        probability = (
            f"(user_{dimension}_reads - 1 + {prior}) / (user_reads - 1 + {PRIOR_READS})"
        )
        scored = scored.withColumn(
            f"{dimension}_surprise", F.expr(f"-log2({probability})")
        )
    scored = scored.drop("hour", "table_reads", "hour_reads").selectExpr(
        "*", "table_surprise + hour_surprise AS score"
    )
    return number_rows(scored, [F.desc("score"), "query_id", "object_id"], "rank")


def unusual_access_scores(
    spark: SparkSession, data_dir: str, tag_value: str = TOP_SECRET
) -> DataFrame:
    """Rank all reads of tables tagged with ``tag_value`` by how unusual the table and hour are for the user."""
    return score_reads(
        *read_audit_logs(spark, data_dir),
        filter_table_tags_by_value(read_catalog_tags(spark, data_dir), tag_value),
    )

"""Tests for access log and query log audits. All users and queries are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pytest

from tallywharf.operators.access_log import extract_column_reads
from tallywharf.operators.tags import get_current_tags
from tallywharf.plans import audit
from tallywharf.plans.audit_sql import EXACT_DISTINCT_READERS
from tallywharf.plans.unusual_access import PRIOR_READS, score_reads
from tallywharf.sources.warehouse import SCHEMAS
from tests.support import to_multiset, make_df, physical_plan, run_sql, sample_dir

# Daylight saving time starts on this day in the test session's time zone, skipping 02:00 to 03:00.
BASE_TIME = datetime(2024, 3, 10, 6)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def make_access_log(spark, reads):
    """Build an access log from (query id, tables read) pairs."""
    rows = [
        (
            query_id,
            BASE_TIME,
            tables and [table and (table, table.upper(), None) for table in tables],
            None,
        )
        for query_id, tables in reads
    ]
    return make_df(spark, rows, SCHEMAS["access_history"])


def make_query_log(spark, queries):
    """Build a query log from (query id, user, start time) tuples."""
    rows = [
        (query_id, None, user and user.upper(), user, None, start)
        for query_id, user, start in queries
    ]
    return make_df(spark, rows, SCHEMAS["query_history"])


def make_tag_assignments(spark, changes):
    """Build "class" tag assignments from ordered (time, domain, object, value) tuples. A None value unsets the tag."""
    rows = [
        (index, time, "SET" if value else "UNSET", domain, name, None, "class", value)
        for index, (time, domain, name, value) in enumerate(changes)
    ]
    return make_df(spark, rows, SCHEMAS["tag_assignments"])


def test_recent_tagged_reads_are_sorted_newest_first(spark):
    classifications = [
        ("TABLE", "vault", "secret"),
        ("TABLE", "plans", "secret"),
        ("TABLE", "menu", "open"),
        ("SCHEMA", "menu", "secret"),
    ]
    tags_df = get_current_tags(
        make_tag_assignments(spark, [(BASE_TIME, *entry) for entry in classifications])
    )
    access_df = make_access_log(
        spark,
        [
            ("q1", ["vault", None, "vault"]),
            ("q2", ["menu"]),
            ("q3", ["plans"]),
            ("old", ["vault"]),
            ("unknown", ["vault"]),
            ("q4", None),
        ],
    )
    start_times = {
        "q1": BASE_TIME - 4 * HOUR + TICK,
        "q2": BASE_TIME,
        "q3": BASE_TIME + HOUR,
        "q4": BASE_TIME,
        "old": BASE_TIME - 4 * HOUR,
    }
    queries_df = make_query_log(
        spark,
        [
            (query_id, f"user{query_id[-1]}", start)
            for query_id, start in start_times.items()
        ],
    )
    rows = audit.recent_tagged_reads(
        access_df, queries_df, tags_df, "secret", 4, BASE_TIME
    ).collect()
    assert [row[2:] for row in rows] == [
        ("q3", "PLANS", "USER3"),
        ("q1", "VAULT", "USER1"),
        ("q1", "VAULT", "USER1"),
    ]


def test_audit_pushes_down_filters_and_prunes_columns(spark):
    plan = physical_plan(audit.audit_tagged_access(spark, sample_dir("sf0.001")))
    assert "GreaterThan(start_time," in plan and "EqualTo(domain,TABLE)" in plan
    assert "query_text" not in plan


def test_tag_is_effective_from_assignment_until_replaced(spark):
    values = [(0, "open"), (0, "secret"), (1, None), (2, "secret"), (2, "open")]
    assignments_df = make_tag_assignments(
        spark,
        [
            (BASE_TIME + hours * HOUR, "TABLE", "vault", value)
            for hours, value in values
        ],
    )
    start_offsets = {
        "before": -TICK,
        "at": 0 * TICK,
        "during": HOUR - TICK,
        "unset": HOUR,
        "overruled": 2 * HOUR,
    }
    access_df = make_access_log(
        spark, [(query_id, ["vault", "vault"]) for query_id in [*start_offsets, "at"]]
    )
    queries_df = make_query_log(
        spark,
        [
            (query_id, None, BASE_TIME + offset)
            for query_id, offset in start_offsets.items()
        ],
    )
    result_df = audit.reads_while_tagged(
        access_df, queries_df, assignments_df, "secret"
    )
    assert to_multiset(result_df.select("query_id", "still_secret")) == to_multiset(
        [("at", False), ("during", False)]
    )


def test_delays_are_rounded_down_and_ignore_time_zones(spark):
    start_times = {
        "limit": BASE_TIME - 3 * HOUR,
        "overdue": BASE_TIME - 3 * HOUR - TICK,
        "early": BASE_TIME + TICK,
        "lost": BASE_TIME + HOUR,
    }
    access_df = make_access_log(
        spark,
        [
            (query_id, [])
            for query_id in ("limit", "overdue", "overdue", "early", "unknown")
        ],
    )
    delays_df = audit.compute_log_delays(
        access_df,
        make_query_log(
            spark, [(query_id, None, start) for query_id, start in start_times.items()]
        ),
    )
    assert to_multiset(delays_df) == to_multiset(
        [
            (BASE_TIME - 4 * HOUR, 1, 1, 1, 10_800, 10_800),
            (BASE_TIME - 3 * HOUR, 1, 1, 0, 10_800, 10_800),
            (BASE_TIME, 1, 1, 0, -1, -1),
            (BASE_TIME + HOUR, 1, 0, 0, None, None),
        ]
    )


def test_extract_column_reads_preserves_positions_after_null_objects(spark):
    row = ("q", BASE_TIME, [None, ("a", None, []), (None, "B", ["x", None, "x"])], None)
    assert to_multiset(
        extract_column_reads(make_df(spark, [row, row], SCHEMAS["access_history"]))
    ) == to_multiset(
        ("q", 2, index, None, "B", name) for index, name in enumerate(["x", None, "x"])
    )


def test_approx_distinct_readers_is_close_to_exact_counts(spark):
    data_dir = sample_dir("sf0.1")
    estimates = sorted(audit.approx_distinct_readers(spark, data_dir).collect())
    for estimate, (table, user_count, last_read) in zip(
        estimates, sorted(run_sql(EXACT_DISTINCT_READERS, data_dir)[1]), strict=True
    ):
        assert tuple(estimate) == (
            table,
            pytest.approx(user_count, rel=0.05, abs=2),
            last_read,
        )


def test_injected_anomalies_rank_first_and_scores_match_brute_force(spark):
    rng = random.Random(2)
    access_patterns = {"day": ("ledger", 9), "night": ("vault", 1), None: ("menu", 12)}
    reads = [
        (user, rng.choice([table, "menu"]), hour + rng.randrange(3))
        for user, (table, hour) in access_patterns.items()
        for _ in range(80)
    ]
    anomalies = [("day", "vault", 23), ("night", "ledger", 1), ("day", "ledger", 2)]
    reads += anomalies
    scored_df = score_reads(
        make_access_log(
            spark,
            [(f"q{index}", [table, table]) for index, (_, table, _) in enumerate(reads)]
            * 2,
        ),
        make_query_log(
            spark,
            [
                (f"q{index}", user, BASE_TIME.replace(hour=hour))
                for index, (user, _, hour) in enumerate(reads)
            ],
        ),
        make_df(spark, [("vault",), ("ledger",), ("vault",)], "object_id string"),
    )
    ranked_rows = scored_df.orderBy("rank").collect()
    ranked_reads = [
        (row.user_name, row.object_id, row.start_time.hour) for row in ranked_rows
    ]
    assert ranked_reads[0] == anomalies[0] and set(ranked_reads[:3]) == set(anomalies)
    assert [row.rank for row in ranked_rows] == list(
        range(1, 1 + sum(table != "menu" for _, table, _ in reads))
    )

    def compute_surprisal(read, feature_index):
        user_values = [other[feature_index] for other in reads if other[0] == read[0]]
        global_frequency = [other[feature_index] for other in reads].count(
            read[feature_index]
        ) / len(reads)
        return -math.log2(
            (
                user_values.count(read[feature_index])
                - 1
                + PRIOR_READS * global_frequency
            )
            / (len(user_values) - 1 + PRIOR_READS)
        )

    assert [row.score for row in ranked_rows] == pytest.approx(
        [
            compute_surprisal(read, 1) + compute_surprisal(read, 2)
            for read in ranked_reads
        ]
    )

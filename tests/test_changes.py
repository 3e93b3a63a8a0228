"""Tests for change logs, change feeds, bookmarks and history, checked against a sequential reference implementation."""

from datetime import date, datetime, timedelta

import pytest

from tallywharf.operators.change_feed import diff_snapshots
from tallywharf.operators.change_history import build_validity_periods
from tallywharf.operators.change_log import END, START, Bookmark, ChangeLog
from tallywharf.plans.change_capture import (
    ChangeStream,
    find_late_statements,
    check_pending_by_column,
    track_columns,
)
from tests import replay
from tests.replay import ROW_SCHEMA, STATEMENT_SCHEMA, Statement
from tests.support import to_multiset, make_df, write_parquet

TRACKED_COLUMNS = ["dept", "job"]
NOON = datetime(2024, 3, 9, 12)


def make_change_log(spark, rows, statements):
    return ChangeLog(
        make_df(spark, rows, ROW_SCHEMA),
        make_df(spark, statements, STATEMENT_SCHEMA),
        "id",
    )


@pytest.fixture(params=[1, 2])
def case(spark, request):
    rows, statements = replay.random_case(request.param)
    return make_change_log(spark, rows, statements), replay.replay_statements(
        rows, statements
    )


def test_point_in_time_snapshots_match_replay(case):
    log, history = case
    assert to_multiset(log.rows_at()) == to_multiset(history[-1][1].values())
    assert to_multiset(log.rows_at(Bookmark(NOON))) == to_multiset(
        replay.state_at(history, NOON).values()
    )


def test_compacted_log_produces_same_snapshot(case):
    log, history = case
    compacted_df = log.latest_statements()
    assert compacted_df.count() < len(history) / 2
    assert to_multiset(
        ChangeLog(log.original, compacted_df, "id").rows_at()
    ) == to_multiset(history[-1][1].values())


def test_net_changes_match_replay(case):
    log, history = case
    assert to_multiset(log.net_changes()) == to_multiset(
        replay.feed(history[0][1], history[-1][1], 4)
    )
    changes_since_noon = replay.feed(replay.state_at(history, NOON), history[-1][1], 3)
    assert to_multiset(
        log.view(TRACKED_COLUMNS).net_changes(Bookmark(NOON))
    ) == to_multiset(changes_since_noon)


@pytest.mark.parametrize("run_length", [1000, 4], ids=["whole-keys", "cut-keys"])
def test_validity_periods_match_replay(case, run_length):
    log, history = case
    assert to_multiset(
        build_validity_periods(log.view(TRACKED_COLUMNS), run_length)
    ) == to_multiset(replay.periods(history, 3))


def test_consume_daily_resumes_after_interruption(case, new_table, stopped_after):
    log, history = case
    stream = ChangeStream(log.view(TRACKED_COLUMNS), new_table())
    for write_count, expected_bookmark in (
        (1, START),
        (2, Bookmark.end_of(date(2024, 3, 8))),
    ):
        with stopped_after(write_count):
            stream.consume_daily(through=date(2024, 3, 8))
        assert stream.bookmark() == expected_bookmark
    stream.consume_daily()
    stream.consume_daily()
    assert to_multiset(stream.delta.read()) == to_multiset(
        replay.daily_change_feed(history, 3)
    )


def test_daily_delta_is_independent_of_batching_and_redelivery(
    spark, new_table, stopped_after
):
    rows, statements = replay.random_case(4)
    sorted_statements = sorted(statements[:150])
    delta = new_table()

    def consume(received_statements):
        ChangeStream(
            make_change_log(spark, rows, received_statements).view(TRACKED_COLUMNS),
            delta,
        ).consume_daily()

    consume(sorted_statements[:50])
    consume(sorted_statements[:100])
    with stopped_after(1):
        consume(sorted_statements[:120])
    consume(sorted_statements)
    assert to_multiset(delta.read()) == to_multiset(
        replay.daily_change_feed(replay.replay_statements(rows, sorted_statements), 3)
    )
    consume(statements)
    writes_before = delta.writes()
    consume(statements + statements[:5])
    assert to_multiset(delta.read()) == to_multiset(
        replay.daily_change_feed(replay.replay_statements(rows, statements), 3)
    )
    assert delta.writes() == writes_before


def test_same_day_revert_removes_change_from_delta(spark, new_table):
    update = Statement(NOON, 1, "UPDATE", 1, "dept", "b")
    revert = Statement(NOON, 2, "UPDATE", 1, "dept", "a")
    delta, counts = new_table(), []
    for statements in ([update], [update, revert]):
        ChangeStream(
            make_change_log(spark, [(1, "a", "x", None)], statements), delta
        ).consume_daily()
        counts.append(delta.read().count())
    assert counts == [2, 0]


def test_out_of_order_batches_keep_delta_consistent_with_table(
    spark, tmp_path, new_table
):
    rows, statements = replay.random_case(5)
    write_parquet(tmp_path / "extract.parquet", rows, ROW_SCHEMA)
    table = new_table()
    delta = new_table()
    before = dict(enumerate(rows))
    expected = []
    for end in (40, 43, len(statements)):
        statements_df = make_df(spark, statements[:end], STATEMENT_SCHEMA)
        stream = track_columns(
            str(tmp_path / "extract.parquet"),
            statements_df,
            "id",
            TRACKED_COLUMNS,
            table,
            delta,
        )
        after = replay.replay_statements(rows, statements[:end])[-1][1]
        expected = expected + replay.feed(before, after, 3)
        before = after
    assert to_multiset(table.read()) == to_multiset(after.values())
    assert to_multiset(delta.read()) == to_multiset(expected)
    assert not stream.has_data()


def test_late_statements_are_detected_using_bookmark_from_prior_days(spark):
    midnight = datetime(2024, 3, 10)
    second = timedelta(seconds=1)
    change_times = {
        1: NOON,
        2: NOON - 1.5 * second,
        3: NOON,
        4: NOON + second,
        5: NOON - second,
        6: NOON,
    }
    arrivals = [
        (1, NOON),
        *((change_id, midnight) for change_id in range(1, 5)),
        (5, midnight - second),
        (9, NOON),
    ]
    late_df = find_late_statements(
        make_df(
            spark,
            [*change_times.items(), (2, change_times[2])],
            "change_id bigint, changed_at timestamp_ntz",
        ),
        make_df(spark, arrivals, "change_id bigint, arrived_at timestamp_ntz"),
    )
    assert to_multiset(
        late_df.select("change_id", "bookmark", "behind_seconds")
    ) == to_multiset([(2, NOON, 1), (3, NOON, 0)])


def test_day_without_net_changes_advances_bookmark(spark, new_table):
    update_and_revert = [
        Statement(NOON, 1, "UPDATE", 1, "dept", "b"),
        Statement(NOON, 2, "UPDATE", 1, "dept", "a"),
    ]
    stream = ChangeStream(
        make_change_log(spark, [(1, "a", "x", None)], update_and_revert), new_table()
    )
    stream.consume_daily()
    assert (stream.bookmark(), stream.delta.read().count()) == (Bookmark(NOON, 2), 0)


STAFF = [(staff_id, "Sales", "Clerk", None) for staff_id in range(1, 5)]
UPDATES = [
    Statement(NOON, 1, "UPDATE", 1, "email", "new"),
    Statement(NOON, 2, "UPDATE", 2, "dept", "Marketing"),
    Statement(NOON, 3, "UPDATE", 3, "job", "Analyst"),
]
EXPECTED_CHANGES = [
    (2, "Sales", "Clerk", "DELETE", True),
    (2, "Marketing", "Clerk", "INSERT", True),
    (3, "Sales", "Clerk", "DELETE", True),
    (3, "Sales", "Analyst", "INSERT", True),
]


def test_bookmark_advances_on_consume_but_not_on_read(spark, new_table):
    view = make_change_log(spark, STAFF, UPDATES).view(TRACKED_COLUMNS)
    delta = new_table()
    stream = ChangeStream(view, delta)
    assert stream.has_data()
    assert (
        to_multiset(stream.pending())
        == to_multiset(stream.pending())
        == to_multiset(EXPECTED_CHANGES)
    )
    stream.consume()
    assert to_multiset(delta.read()) == to_multiset(EXPECTED_CHANGES)
    assert not ChangeStream(view, delta).has_data()


def test_tracking_resumes_and_appends_only_new_changes(
    spark, tmp_path, new_table, stopped_after
):
    write_parquet(tmp_path / "extract.parquet", STAFF, ROW_SCHEMA)
    table, delta = new_table(), new_table()

    def track_changes(statements):
        statements_df = make_df(spark, statements, STATEMENT_SCHEMA)
        return track_columns(
            str(tmp_path / "extract.parquet"),
            statements_df,
            "id",
            TRACKED_COLUMNS,
            table,
            delta,
        )

    with stopped_after(3):
        track_changes(UPDATES)
    track_changes(UPDATES)
    stream = track_changes([*UPDATES, Statement(NOON, 4, "DELETE", 2)])
    assert to_multiset(delta.read()) == to_multiset(
        [*EXPECTED_CHANGES, (2, "Marketing", "Clerk", "DELETE", False)]
    )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "Sales", "Clerk", "new"), (3, "Sales", "Analyst", None), STAFF[3]]
    )
    assert not stream.has_data()


def test_pending_changes_by_column(spark):
    bookmarks = {"start": START, "later": Bookmark(NOON, 2), "end": END}
    rows = check_pending_by_column(
        make_change_log(spark, STAFF, UPDATES), bookmarks
    ).collect()
    assert len(rows) == 9
    assert {(row.bookmark, row.watched_column) for row in rows if row.has_data} == {
        *(("start", column) for column in ("dept", "job", "email")),
        ("later", "job"),
    }


def test_empty_log_is_a_no_op(spark, new_table):
    log = make_change_log(spark, STAFF, [])
    stream = ChangeStream(log, new_table())
    stream.consume()
    assert (stream.bookmark(), stream.delta.read().count()) == (START, 0)
    assert to_multiset(log.rows_at()) == to_multiset(STAFF)


@pytest.mark.parametrize(
    "bookmark", [START, END, Bookmark(NOON, -3), Bookmark.end_of(date(2024, 2, 29))]
)
def test_bookmark_round_trips_through_label(bookmark):
    assert Bookmark.from_label(bookmark.label) == bookmark


def test_diff_snapshots_accounts_for_duplicate_rows(spark):
    old_rows = [
        (1, "a", "x"),
        (2, "a", "x"),
        (2, "a", "x"),
        (2, "a", "x"),
        (3, None, "x"),
        (None, "a", "x"),
    ]
    new_rows = [(1, "a", "y"), (2, "a", "x"), (3, "b", "x"), (None, "b", "x")]
    changes_df = diff_snapshots(
        *(
            make_df(spark, rows, "id int, dept string, email string")
            for rows in (old_rows, new_rows)
        ),
        "id",
        ["dept"]
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            (2, "a", "DELETE", False),
            (2, "a", "DELETE", False),
            (3, None, "DELETE", True),
            (3, "b", "INSERT", True),
            (None, "a", "DELETE", False),
            (None, "b", "INSERT", False),
        ]
    )

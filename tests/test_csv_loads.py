"""Tests for CSV validation and loading. All file contents, including the malformed records, are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallywharf.plans import csv_loads
from tallywharf.plans.tiered_loads import (
    TieredLoader,
    check_load_warehouses,
    latest_statements,
    find_load_statements,
)
from tallywharf.sources import landing
from tallywharf.sources.csv_files import CsvFeed, CsvFormat, read_exports
from tallywharf.sources.stage import Stage
from tallywharf.sources.warehouse import SCHEMAS
from tests.support import to_multiset, make_df, write_files

# This wall-clock time doesn't exist in the test session's time zone (daylight saving gap).
TIMESTAMP = datetime(2024, 3, 10, 2, 30)
VALID_RECORD = f"{TIMESTAMP},1.5"


def make_transaction_file(size_bytes: int) -> str:
    """Return CSV content with one valid record, padded to exactly ``size_bytes`` bytes."""
    return f"h\n{VALID_RECORD}\n".ljust(size_bytes)


def test_invalid_record_rejects_entire_file(spark, tmp_path, new_table):
    files = {
        "dumps/1.csv": ' a "b \n#c\nNULL\nNULL',
        "dumps/2.csv": "ok\n\nnot,ok\n",
        "dumps/3.txt": "x",
        "dumps/4.csv": "",
    }
    feed = landing.dumps_feed(spark, write_files(tmp_path, files))
    target = new_table()
    csv_loads.ingest_files(feed, target)
    rerun_result = csv_loads.ingest_files(feed, target)
    assert to_multiset(rerun_result.loaded) == to_multiset(
        [(' a "b ',), ("#c",), ("NULL",), ("NULL",)]
    )
    assert to_multiset(rerun_result.errors) == to_multiset(
        [("dumps/2.csv", 2, "field_count", "not,ok")]
    )
    assert to_multiset(rerun_result.held_back) == to_multiset([("dumps/2.csv",)])


RECORD_ERRORS = {
    VALID_RECORD: [],
    ",": [],
    "2024-02-29 23:59:59,-007": [],
    f"{TIMESTAMP}": ["field_count"],
    "x,y,": ["field_count"],
    "2023-02-29 00:00:00,1e3": ["date_time", "trans_amount"],
    "2024-03-10 24:00:00,.5": ["date_time", "trans_amount"],
    "2024-03-10 23:59:60,1.": ["date_time", "trans_amount"],
    "2024-03-10,NaN": ["date_time", "trans_amount"],
    f" {TIMESTAMP},1": ["date_time"],
    f'{TIMESTAMP},"1"': ["trans_amount"],
    f"{TIMESTAMP},+1": ["trans_amount"],
    f"{TIMESTAMP},1 ": ["trans_amount"],
}


@pytest.fixture
def mixed_feed(spark, tmp_path):
    return landing.transactions_feed(
        spark,
        write_files(
            tmp_path, {"transactions/a": "\r\n\r\n".join(["", "h", *RECORD_ERRORS])}
        ),
    )


def test_validation_reports_each_error_with_its_location(mixed_feed):
    assert to_multiset(csv_loads.validate_files(mixed_feed)) == to_multiset(
        ("transactions/a", record_number, error, record)
        for record_number, (record, errors) in enumerate(RECORD_ERRORS.items(), 1)
        for error in errors
    )


@pytest.mark.parametrize("split_bytes", [1 << 20, 9], ids=["one-split", "several"])
def test_duplicate_invalid_records_are_reported_separately(
    spark, tmp_path, new_table, split_bytes
):
    stage = Stage(
        spark,
        write_files(tmp_path / "stage", {"a": "h\nbad\n,1\nbad\nbad\nbad"}),
        split_bytes=split_bytes,
    )
    feed = CsvFeed(stage, "at date, amount int", CsvFormat(header=True))
    expected = to_multiset(
        ("a", record_number, "field_count", "bad") for record_number in (1, 3, 4, 5)
    )
    assert (
        to_multiset(csv_loads.validate_files(feed))
        == to_multiset(csv_loads.ingest_files(feed, new_table()).errors)
        == expected
    )


@pytest.mark.parametrize("split_bytes", [1 << 20, 1000], ids=["one-split", "several"])
def test_multiline_record_preserves_newlines_and_counts_as_one_record(
    spark, tmp_path, new_table, split_bytes
):
    texts = ['a\r\n\n "b",\\\n', "", '"', 'long "\n' * 3000]
    valid_records = [
        'x,"{}",2024-03-10 02:30:00.25'.format(text.replace('"', '""'))
        for text in texts
    ]
    content = "\r\n".join(
        ['"head\ner"', 'y,"1\n2",soon', *valid_records, 'z,"1\n2",,', ",,"]
    )
    feed = landing.file_bundles_feed(
        spark, write_files(tmp_path / "stage", {"a": content})
    )
    feed = replace(feed, stage=replace(feed.stage, split_bytes=split_bytes))
    target = new_table()
    loaded_df = csv_loads.append_files(feed, target, with_origin=True)
    expected = [
        ("a", record_number, "x", text, TIMESTAMP.replace(microsecond=250_000))
        for record_number, text in enumerate(texts, 2)
    ]
    assert to_multiset(loaded_df) == to_multiset(
        [*expected, ("a", 7, None, None, None)]
    )
    assert to_multiset(csv_loads.validate_files(feed)) == to_multiset(
        [
            ("a", 1, "modified_at", 'y,"1\n2",soon'),
            ("a", 6, "field_count", 'z,"1\n2",,'),
        ]
    )


def test_parsed_records_can_be_queried_in_place(mixed_feed):
    parsed_df = mixed_feed.read()
    assert to_multiset(
        parsed_df.filter("row.trans_amount < 0").select("row.date_time")
    ) == to_multiset([(datetime(2024, 2, 29, 23, 59, 59),)])
    errors_df = parsed_df.selectExpr("row", "explode(errors) AS error").filter(
        "row.trans_amount = 1"
    )
    assert to_multiset(errors_df.select("row.date_time", "error")) == to_multiset(
        [(None, "date_time")]
    )


def test_every_record_is_appended_or_quarantined(mixed_feed, new_table):
    target = new_table()
    for label in ("first", "first", "second"):
        loaded_df = csv_loads.append_files(mixed_feed, target, label)
    assert to_multiset(loaded_df) == to_multiset(
        [(TIMESTAMP, 1.5), (None, None), (datetime(2024, 2, 29, 23, 59, 59), -7.0)] * 2
    )
    invalid_rows = [
        ("transactions/a", record_number, *entry)
        for record_number, entry in enumerate(RECORD_ERRORS.items(), 1)
        if entry[1]
    ]
    assert to_multiset(target.companion("quarantine").read()) == to_multiset(
        invalid_rows * 2
    )


def test_quoted_upload_fields_map_to_columns_by_position(spark, tmp_path, new_table):
    records = {
        '1,"a, b","say ""hi""", back\\slash ,2024-02-29': (
            1,
            "a, b",
            'say "hi"',
            " back\\slash ",
            date(2024, 2, 29),
        ),
        '"-2","","""","end\\",2023-02-29': (-2, None, '"', "end\\", None),
        "9223372036854775808,short": (None, "short", None, None, None),
        '#4,5" nail," ",NULL,1500-01-02,extra': (
            None,
            '5" nail',
            " ",
            "NULL",
            date(1500, 1, 2),
        ),
    }
    filename = "uploads/week3_data.csv"
    feed = landing.uploads_feed(
        spark,
        write_files(
            tmp_path,
            {filename: "\r\n".join(["h", *records]), "uploads/other.csv": "h\n1"},
        ),
    )
    assert to_multiset(csv_loads.consolidate_files(feed, new_table())) == to_multiset(
        (filename, *row) for row in records.values()
    )


def test_parses_custom_delimiter_and_column_types(spark, tmp_path):
    stage = Stage(
        spark, write_files(tmp_path, {"a": 'TRUE|"1|2"|12.5\nyes|x|1000\nfalse|"|"'})
    )
    feed = CsvFeed(
        stage,
        "flag boolean, `a b` string, price decimal(4,1)",
        CsvFormat(quoted=True, delimiter="|"),
    )
    assert to_multiset(feed.read().select("row", "errors")) == to_multiset(
        [
            ((True, "1|2", 12.5), []),
            ((None, "x", None), ["flag", "price"]),
            ((False, "|", None), ["field_count"]),
        ]
    )


def test_read_exports_preserves_empty_strings_and_fails_on_malformed_record(
    spark, tmp_path, new_table
):
    write_files(
        tmp_path,
        {
            "clean": 'n,text\n1,\n2,""\n3," a,""b"""\n4,"two\nlines"\n',
            "dirty": "n,text\nfour,x\n",
        },
    )
    clean_df = read_exports(
        spark, [str(tmp_path / "clean")], "n int, text string", multi_line=True
    )
    assert to_multiset(clean_df) == to_multiset(
        [(1, None), (2, ""), (3, ' a,"b"'), (4, "two\nlines")]
    )
    target = new_table()
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        target.replace(
            read_exports(spark, [str(tmp_path / "dirty")], "n int, text string")
        )
    assert not target.exists()


def test_reload_reports_missing_and_empty_files(spark, tmp_path, new_table):
    stage = Stage(
        spark,
        write_files(
            tmp_path / "stage", {"a/x": "h\nbad\nbad", "a/empty": "", "b/y": "h\n1"}
        ),
    )
    filenames_df = make_df(
        spark, [("a/x",), ("a/x",), ("a/empty",), ("a/y",), ("a",)], "filename string"
    )
    raw_table = new_table()
    report_df = csv_loads.reload_files(stage, filenames_df, raw_table)
    assert to_multiset(report_df) == to_multiset(
        [("a/x", True, 2), ("a/empty", True, 0), ("a/y", False, 0), ("a", False, 0)]
    )
    assert to_multiset(raw_table.read()) == to_multiset([("a/x", "bad")] * 2)


TIERED_FILES = {
    "transactions/at.csv": make_transaction_file(10_240),
    "transactions/sub/at.csv": make_transaction_file(10_241),
    "transactions/empty.csv": "",
    "transactions/header.csv": "h\n",
    "transactions/bad.csv": f"h\n{VALID_RECORD}\nbad",
}


def test_tiered_load_routes_by_size_threshold_and_is_incremental(
    spark, tmp_path, new_table
):
    loader = TieredLoader(
        landing.transactions_feed(spark, write_files(tmp_path, TIERED_FILES)),
        new_table(),
    )
    assert to_multiset(loader.run()) == to_multiset([(5, 4, 1, 2)])
    assert to_multiset(loader.log.read()) == to_multiset(
        [
            ("transactions/at.csv", 10_240, "xsmall", "loaded", 1),
            ("transactions/sub/at.csv", 10_241, "small", "loaded", 1),
            ("transactions/empty.csv", 0, "xsmall", "loaded", 0),
            ("transactions/header.csv", 2, "xsmall", "loaded", 0),
            ("transactions/bad.csv", 29, "xsmall", "rejected", 0),
        ]
    )
    write_files(tmp_path, {"transactions/new.csv": make_transaction_file(100)})
    assert to_multiset(loader.run()) == to_multiset([(1, 1, 0, 3)])


@pytest.mark.parametrize("writes", [1, 2])
def test_interrupted_tiered_load_resumes_without_duplicates(
    spark, tmp_path, new_table, stopped_after, writes
):
    feed = landing.transactions_feed(spark, write_files(tmp_path, TIERED_FILES))
    target = new_table()
    with stopped_after(writes):
        TieredLoader(feed, target).run()
    assert TieredLoader(feed, target).run().first().rows_in_table == 2
    assert target.companion("log").read().count() == len(TIERED_FILES)


def test_tiered_load_handles_empty_directory(spark, tmp_path, new_table):
    (tmp_path / "transactions").mkdir()
    assert to_multiset(
        TieredLoader(landing.transactions_feed(spark, str(tmp_path)), new_table()).run()
    ) == to_multiset([(0, 0, 0, 0)])


def test_loads_are_checked_against_expected_warehouse_for_file_size(spark):
    make_copy_statement = "copy into transactions from @landing files = ('{}')".format
    query_history = [
        (make_copy_statement("big"), "MY_SMALL_WH"),
        (make_copy_statement("big"), "MY_XSMALL_WH"),
        (make_copy_statement("big"), None),
        (make_copy_statement("gone"), None),
        (make_copy_statement("tiny") + "\n", "MY_XSMALL_WH"),
        (make_copy_statement("tiny").upper(), "MY_XSMALL_WH"),
        (None, None),
    ]
    loads_df = find_load_statements(
        make_df(spark, query_history, "query_text string, warehouse_name string")
    )
    files_df = make_df(
        spark, [("big", 10_241), ("tiny", 10_240)], "filename string, size bigint"
    )
    assert to_multiset(check_load_warehouses(files_df, loads_df)) == to_multiset(
        [
            ("big", 10_241, "MY_SMALL_WH", 3, 2),
            ("tiny", 10_240, "MY_XSMALL_WH", 0, 0),
            ("gone", None, None, 1, 0),
        ]
    )


def test_latest_statements_break_ties_by_id(spark):
    day_by_query_id = {"b": 2, "a": 2, "c": 3, "d": 1}
    rows = [
        (query_id, None, None, None, None, datetime(2024, 1, day))
        for query_id, day in day_by_query_id.items()
    ]
    latest_df = latest_statements(
        make_df(spark, rows, SCHEMAS["query_history"]), count=2
    )
    assert [(row.recency, row.query_id) for row in latest_df.collect()] == [
        (1, "c"),
        (2, "a"),
    ]

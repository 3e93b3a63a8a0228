"""Tests for the command-line interface."""

import pytest

from tallywharf.cli import main
from tests.support import to_multiset, sample_dir, write_files, write_parquet

CSV_ARGS = ["--header", "--delimiter", ";", "--schema", "id int, name string"]


@pytest.fixture
def stage(spark, tmp_path):
    # The second file contains a deliberately malformed record.
    return write_files(
        tmp_path / "stage",
        {"good.csv": "id;name\n1;a\n", "mixed.csv": "id;name\n2;b\nthree;c\n"},
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["list"], "mixed.csv"),
        (["preview", "--header"], "three;c"),
        (["profile"], "line_count"),
        (["validate", *CSV_ARGS], "three;c"),
    ],
)
def test_reports_are_printed(stage, capsys, command, shown):
    main([*command, stage])
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "ids"),
    [("ingest", [1]), ("append", [1, 2]), ("load-by-tier", [1]), ("follow", [1])],
)
def test_csv_loads_write_to_target_table(stage, new_table, command, ids):
    target = new_table()
    main([command, stage, *CSV_ARGS, "--target", target.path])
    assert sorted(row.id for row in target.read().collect()) == ids


def test_parquet_and_json_loads(tmp_path, new_table):
    write_parquet(tmp_path / "a.parquet", [(1,)], "id int")
    parquet_target = new_table()
    json_target = new_table()
    main(["load-parquet", str(tmp_path / "a.parquet"), "--target", parquet_target.path])
    main(
        [
            "load-json",
            write_files(tmp_path / "json", {"a": "[1, 2]"}),
            "--target",
            json_target.path,
        ]
    )
    assert (to_multiset(parquet_target.read()), json_target.read().count()) == (
        to_multiset([(1,)]),
        2,
    )


def test_warehouse_job_result_can_be_saved(new_table):
    target = new_table()
    main(
        [
            "run",
            "plans.tiered_loads.recent_query_history",
            sample_dir("sf0.001"),
            "--save",
            target.path,
        ]
    )
    assert target.read().count() == 100

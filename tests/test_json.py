"""Tests for parsing, flattening and nesting JSON. All documents, including malformed ones, are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from tallywharf.plans.json_loads import load_raw_documents
from tallywharf.sources.json_files import parse_files, read_documents
from tests.support import make_df

INVALID_JSON = [
    "",
    " ",
    '[{"a": 1}',
    "{} x",
    "1,2",
    "1]",
    '{"a": 1}{"a": 2}',
    "[1,]",
    "{'a': 1}",
    "NaN",
    "[1] ,2]",
]
INVALID_JSON += ["[" * 100_000, "[1e999, Infinity]"]

ANNE = {
    "Name": "Anne",
    "Birth": "1451-04-22",
    "Death": "1582-10-10",
    "Start of Reign": "1500-02-29",
    "End of Reign": "",
    "Nickname": ["a", None, 3, "d"],
    "Consort/Queen Consort": "Solo",
    "Age at Time of Death": 70,
    "Duration": {"years": [1, 2]},
}
BORIS = {
    "Name": "Boris",
    "Birth": "1451-04-22",
    "Start of Reign": "1470-01-01",
    "nickname": ["lower"],
    "Death": None,
}
ERAS = [
    {
        "Era": "Early",
        "Houses": [
            {"House": "Elm", "Monarchs": [ANNE, None, BORIS, BORIS]},
            {"House": 5, "Monarchs": "no"},
        ],
    },
    {"Era": "Late", "Houses": None},
]
FILES = {
    "a.json": json.dumps(ERAS, indent=2),
    "cut.json": '[{"Era": ',
    "empty.json": "",
    "none.json": " [ ] ",
}


def make_files_df(spark, contents):
    return make_df(spark, contents.items(), "file_path string, content string")


@pytest.fixture
def eras(spark):
    return read_documents(make_files_df(spark, FILES), "era_doc", "era_index")


def test_only_fully_valid_json_files_are_parsed(spark):
    valid_cases = {
        "[]": [],
        "[1, null, [2]]": [1, None, [2]],
        ' {"a": 1, "a": 2}\n': [{"a": 2}],
        "null": [None],
        '"x"': ["x"],
    }
    parsed_df = parse_files(
        make_files_df(spark, {text: text for text in [*valid_cases, *INVALID_JSON]})
    )
    json_by_path = dict(parsed_df.select("file_path", F.to_json("documents")).collect())
    assert {
        path: text and json.loads(text) for path, text in json_by_path.items()
    } == valid_cases | dict.fromkeys(INVALID_JSON)

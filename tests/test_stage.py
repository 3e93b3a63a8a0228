"""Tests for listing and reading staged files in place. All files, including malformed ones, are synthetic."""

import gzip
import io
import random
import re

import pytest
from tallywharf.sources.text_splits import read_split

# This file fails to decompress, which reveals whether a scan opens it.
UNREADABLE_FILES = {"trap/broken.gz": "not a gzip stream"}

parametrize_split_bytes = pytest.mark.parametrize(
    "split_bytes", [1 << 20, 3], ids=["whole", "split"]
)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("header", [False, True])
def test_split_reads_match_whole_file_for_any_split_size(header, multi_line):
    rng = random.Random(0)
    record_pattern = (
        r'((?:"[^"]*+"?+|[^"\n])*?)(?:\r?\n|\Z)' if multi_line else r"(.*?)(?:\r?\n|\Z)"
    )
    for _ in range(300):
        text = "".join(
            rng.choices(
                ["\n", "\r\n", "\r", " ", "\t", "é", ",", '"'], k=rng.randrange(30)
            )
        )
        data = text.encode()
        split_size = rng.randrange(1, 12)
        actual = []
        for start in range(0, len(data), split_size):
            in_quotes = multi_line and data[:start].count(b'"') % 2 == 1
            for _, records in read_split(
                io.BytesIO(data), start, split_size, header, multi_line, in_quotes
            ):
                actual += records.to_pylist()
        assert (
            actual
            == [line for line in re.findall(record_pattern, text) if line.strip(" ")][
                header:
            ]
        ), (text, split_size)

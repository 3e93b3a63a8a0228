"""Tests for writing and reading token files, using whole-text tokenization as the reference."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallywharf.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tallywharf.session import override_settings
from tests.llm.brute_force import tokenizer_file
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_LEVEL_TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_and_random_access(spark, tmp_path, name, end_id):
    rng = random.Random(0)
    random_texts = (
        "".join(
            rng.choices([" ", " ", "\n", "a", ".", ",", "'s", "1", "#", "é", " "], k=40)
        )
        for _ in range(200)
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts], -3),
        (500, "twice"),
        (500, "twice"),
        (None, "no id"),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]

    output_dir = str(tmp_path / "token files")
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = make_corpus_df(spark, rng.sample(rows, len(rows)))
        write_token_files(
            docs_df,
            tokenizer_file(name),
            output_dir,
            end_id,
            sequence_length=16,
            batch_sequences=3,
        )
    # Simulate a partial file left by a lost executor.
    (tmp_path / "token files/tokens-00000001-lost.arrow").write_bytes(b"ARROW1")

    offsets = itertools.accumulate(map(len, expected), initial=0)
    assert list(
        map(tuple, read_token_files(spark, output_dir).orderBy("start").collect())
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(rows, expected, offsets, strict=False)
    ]
    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    views = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in views} == {(16, 16)}
    assert np.concatenate(
        [ids[np.asarray(mask)] for ids, mask in views]
    ).tolist() == list(itertools.chain(*expected))


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_corpus_df(spark, [(None, "the")] * 90),
            tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE),
            str(tmp_path),
            end_id=2,
        )
    assert len(list(tmp_path.glob("*.arrow"))) == 3
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 180, 2))


def test_empty_table_and_existing_output(spark, tmp_path):
    write_token_files(
        make_corpus_df(spark, []),
        tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE),
        str(tmp_path),
        end_id=2,
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == list(TokenSequences(str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus_df(spark, []),
            tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE),
            str(tmp_path),
            end_id=2,
        )

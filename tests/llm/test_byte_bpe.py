"""Tests for byte-level BPE encoding and decoding, using tiktoken as the reference."""

import base64
import random

import numpy as np
import pytest

from tallywharf.llm.byte_bpe import decode, encode, read_ranks
from tests.llm.brute_force import load_tiktoken_encoding, tokenizer_file
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus_df, random_words
from tests.support import to_multiset, make_df

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "aa",
    "the",
    "'s",
    "'",
    "0",
    "=",
    "é",
    "漢",
    "😀",
    " ",
    " ",
    "\x1f",
    "\x85",
]
TEXT_FRAGMENTS += [".", ","]


@pytest.mark.parametrize(
    ("name", "packed", "block_bytes"),
    [
        ("byte_bpe_50k.tiktoken", False, 1 << 20),
        ("byte_bpe_multi_50k.tiktoken", True, 4000),
    ],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name, packed, block_bytes):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 20_000)),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(900)),
    ]
    texts += [
        fragment * count for fragment in TEXT_FRAGMENTS for count in (2, 3, 7, 1001)
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    vocabulary = read_ranks(tokenizer_file(name))
    encoder = load_tiktoken_encoding(tokenizer_file(name))
    decoded_df = decode(
        encode(
            make_corpus_df(spark, rows),
            vocabulary,
            packed=packed,
            block_bytes=block_bytes,
        ),
        vocabulary,
    )
    actual = (
        (doc_id, np.frombuffer(ids, "<u4").tolist() if packed else ids, data)
        for doc_id, ids, data in decoded_df.collect()
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_small_vocabulary_with_token_unreachable_by_merges(spark, tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"aab": 257,
        b"xyz": 300,
    }
    (tmp_path / "ranks").write_text(
        "".join(f"{base64.b64encode(t).decode()} {rank}\n" for t, rank in ranks.items())
    )
    vocabulary = read_ranks(tmp_path / "ranks")
    expected = {
        "aaab": [256, 97, 98],
        "aaaab": [256, 257],
        "xyz": [300],
        "xyzx": [120, 121, 122, 120],
    }
    assert (
        dict(
            encode(
                make_corpus_df(spark, enumerate(expected)), vocabulary, keep=["text"]
            ).collect()
        )
        == expected
    )
    assert to_multiset(
        decode(
            make_df(spark, [(None, 1)], "token_ids array<int>, decoded int"), vocabulary
        )
    ) == to_multiset([(None, b"")])
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode(make_df(spark, [([299],)], "token_ids array<int>"), vocabulary).collect()


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "only-null"])
def test_tables_without_text(spark, rows):
    vocabulary = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    assert to_multiset(
        decode(encode(make_corpus_df(spark, rows), vocabulary), vocabulary)
    ) == to_multiset([(1, [], b"")] * len(rows))

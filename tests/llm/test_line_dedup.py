"""Tests for line deduplication, using a brute-force comparison of each line with all earlier lines as the reference."""

import random

import pytest

from tallywharf.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    random_words,
)
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("threshold", "tile_side"), [(0.8, 1 << 14), (0.8, 16), (0.55, 64)]
)
def test_matches_brute_force(spark, threshold, tile_side):
    # Generate groups of similar lines with widely varying lengths, edited so many pairs fall near the threshold.
    rng = random.Random(tile_side)
    lines = [
        " ".join(random_words(rng, rng.randint(1, 6), "ka lo")) for _ in range(100)
    ]
    for length, copies in [
        (4, 40),
        (9, 150),
        (30, 300),
        (70, 60),
        (400, 30),
        (1500, 12),
    ]:
        original = random_words(rng, length)
        edit_counts = (
            int(length * (1 - threshold) * rng.uniform(0.2, 2)) for _ in range(copies)
        )
        lines += [
            " ".join(apply_random_edits(rng, original, count)) for count in edit_counts
        ]
    lines += [line.upper() for line in rng.sample(lines, 30)] + ["kalo mine"] * 200
    rng.shuffle(lines)
    texts = dict(
        enumerate(
            [
                *("\n".join(lines[start::150]) for start in range(150)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            -20,
        )
    )
    deduped_df = remove_repeated_lines(
        make_corpus_df(spark, texts.items()), threshold, tile_side
    )
    assert dict(
        deduped_df.select("doc_id", "text").collect()
    ) == brute_force.without_repeated_lines(texts, threshold)


def test_duplicate_chains_ties_edge_case_ids_and_extra_columns(spark):
    first_row = (1, "a b c d\n \nx")
    rows = [
        first_row,
        first_row,
        (2, "a b c d e\r\n\nA b c d e f\nnew\nnew"),
        (None, "x\ny"),
        (3, "x"),
        (4, None),
    ]
    deduped_df = remove_repeated_lines(
        make_corpus_df(spark, rows).withColumnRenamed("size", "n_lines")
    )
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == to_multiset(
        [
            (*first_row, 2, 0),
            (*first_row, 2, 0),
            (2, "\nnew", 4, 3),
            (None, "y", 2, 1),
            (3, "", 1, 1),
            (4, None, 0, 0),
        ]
    )
    assert [
        deduped_df.first()[name] for name in CONFLICTING_COLUMN_NAMES if name != "size"
    ] == ["extra"] * 11


def test_near_duplicates_with_null_ids_and_many_duplicate_rows(spark):
    rows = [(1, "a b c d e"), (None, "a b c d e f\nown")] * 300
    deduped_df = remove_repeated_lines(make_corpus_df(spark, rows))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "a b c d e"), (None, "own")] * 300
    )


def test_document_with_many_lines(spark):
    lines = [f"line{i}" for i in range(60_000)]
    deduped_df = remove_repeated_lines(
        make_corpus_df(spark, [(1, "\n".join(lines * 2))])
    ).filter("n_removed < n_lines")
    assert to_multiset(deduped_df.select("text")) == to_multiset([("\n".join(lines),)])


def test_empty_table(spark):
    assert remove_repeated_lines(make_corpus_df(spark, [])).collect() == []

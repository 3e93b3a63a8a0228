"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "id",
    "size",
    "words",
    "lines",
    "line",
    "count",
    "kept",
    "score",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünïcödé İß 漢字 😀   \u0085 \x1c\x00 it's  'll 123 ٤٥ 　x ﻿",
    "two\r\n\r\nlines \n",
    " <|endoftext|> #",
    "z" * 30_001,
]


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def random_words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> list[str]:
    """Generate random words of one to four syllables, so that short words repeat often."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random deletions, insertions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words

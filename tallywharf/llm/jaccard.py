"""Exact Jaccard similarity for candidate pairs, computed on words rather than their hashes."""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame

from tallywharf.operators.skew import lookup_join


def as_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a ratio of small integers, so rounding never drops a pair exactly at it."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies between 0.001 and 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the (``id``, ``other``) pairs whose Jaccard similarity over ``width``-word shingles meets ``threshold``.

    ``texts`` maps each ``id`` to its ``text``. Only ASCII letters are lowercased.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = [
                are_similar(
                    shingle_set(text.as_py(), width),
                    shingle_set(other_text.as_py(), width),
                    threshold,
                )
                for text, other_text in zip(
                    batch["text"], batch["other_text"], strict=True
                )
            ]
            yield batch.select(["id", "other"]).filter(pa.array(is_similar, pa.bool_()))

    texts = texts.selectExpr("id", "binary(text) AS text")
    text_pairs = lookup_join(
        lookup_join(pairs.select("id", "other"), texts, ["id"]),
        texts.toDF("other", "other_text"),
        ["other"],
    )
    return text_pairs.mapInArrow(verify_partition, "id bigint, other bigint")


def are_similar(left: set, right: set, threshold: Fraction) -> bool:
    """Check whether the Jaccard similarity of two sets is at least ``threshold``."""
    n_shared = len(left & right)
    return (
        n_shared * threshold.denominator
        >= (len(left) + len(right) - n_shared) * threshold.numerator
    )


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ASCII-lowercased ``width``-word shingles.

    Text with fewer than ``width`` words produces a single shingle, or an empty set if it has no words.
    """
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )

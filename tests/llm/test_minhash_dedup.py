"""Tests for MinHash deduplication, using all-pairs shingle set comparison as the reference."""

import random

import numpy as np
import pytest

from tallywharf.llm.minhash_dedup import (
    _compute_sketch,
    compute_num_bands,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallywharf.llm.words import mix_bits
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    random_words,
)
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"), [(3, 0.85, 1 << 18), (5, 0.8, 4000)]
)
def test_matches_brute_force(spark, width, threshold, tile_shingles):
    # Cover many texts near the threshold, two linked dense clusters, a transitive chain, and long and short texts.
    rng = random.Random(width)
    borderline_base = random_words(rng, 120)
    dense_base = random_words(rng, 400)
    long_base = random_words(rng, 6000)
    chain = [random_words(rng, 80)]
    for _ in range(20):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    word_lists = [
        *chain,
        *(
            apply_random_edits(rng, borderline_base, rng.randrange(7))
            for _ in range(150)
        ),
        *(
            apply_random_edits(rng, centre, 1)
            for centre in (dense_base, dense_base[:-22] + random_words(rng, 22))
            for _ in range(40)
        ),
        *(
            apply_random_edits(rng, long_base, n_edits)
            for n_edits in (0, 100, 200, 400)
        ),
        *(random_words(rng, rng.randint(1, 5), "a") for _ in range(60)),
    ]
    texts = [
        *map(" ".join, word_lists),
        "\n".join(borderline_base).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, texts.items()),
        width,
        threshold,
        tile_shingles=tile_shingles,
    )
    assert to_multiset(clusters_df.drop("key")) == to_multiset(
        brute_force.near_duplicate_groups(texts, width, threshold)
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    at_threshold = [(1, "a b c d"), (2, "a b c d e")]
    below_threshold = [(3, "f g h"), (4, "f g h i")]
    rows = [
        *at_threshold,
        (1, "a b c d"),
        *below_threshold,
        (None, "f g h"),
        (None, "alone"),
        (3, "same id"),
        (5, None),
    ]
    docs_df = make_corpus_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, width=1, threshold=0.8)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [at_threshold[0], *below_threshold, *rows[-3:]]
    )


def test_half_key_collision_rate_matches_independent_minhashes():
    # Each pair of sets shares 34 of 40 elements (Jaccard similarity 0.85).
    rng = np.random.default_rng(0)
    seeds = mix_bits(np.arange(1, 69, dtype=np.uint64))
    unions = rng.integers(2**63, size=(3000, 40), dtype=np.uint64)
    sketch_pairs = (
        (_compute_sketch(words[:37], 1, seeds), _compute_sketch(words[3:], 1, seeds))
        for words in unions
    )
    collisions = [
        (left["halves"] == right["halves"]).sum() for left, right in sketch_pairs
    ]
    probability = 0.85**4
    assert (np.mean(collisions), np.var(collisions)) == pytest.approx(
        (17 * probability, 17 * probability * (1 - probability)), rel=0.08
    )


def test_num_bands_depends_on_threshold():
    assert [compute_num_bands(threshold, 1e-4) for threshold in (1, 0.85, 0.8)] == [
        2,
        17,
        23,
    ]
    with pytest.raises(ValueError, match="too low"):
        compute_num_bands(0.1, 1e-4)


def test_empty_table(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).collect() == []

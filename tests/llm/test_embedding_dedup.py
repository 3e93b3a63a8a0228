"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pytest

from tallywharf.llm.binary_codes import learn_rotation, train_quantiser, normalise_rows
from tallywharf.llm.embedding_dedup import cluster_embeddings
from tests.llm import brute_force
from tests.llm.samples import make_corpus_df
from tests.support import to_multiset

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so its cosine similarity to the original is exactly `cosine`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_rotation_reduces_quantisation_error():
    points = np.random.default_rng(0).normal(size=(500, 16)) * np.linspace(2, 0.2, 16)
    initial, learned = (
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 25)
    )
    assert learned @ learned.T == pytest.approx(np.eye(16))
    initial_error, learned_error = (
        np.square(np.sign(points @ rotation) - points @ rotation).sum()
        for rotation in (initial, learned)
    )
    assert learned_error < 0.9 * initial_error


@pytest.mark.parametrize(
    ("dimensions", "shift"), [(2, 0), (16, 0), (64, 0.5), (64, 5), (200, 0)]
)
def test_hash_tables_recall_held_out_pairs_at_threshold(dimensions, shift):
    rng = np.random.default_rng(dimensions)
    sample, held_out = (
        normalise_rows(rng.normal(size=(600, dimensions)) + shift) for _ in range(2)
    )
    quantiser = train_quantiser(sample, cosine=0.9, recall=0.97, key_bits=16)
    differing_bits = quantiser.encode(held_out) ^ quantiser.encode(
        rotate_vectors(rng, held_out, 0.9)
    )
    within_radius = np.bitwise_count(differing_bits).sum(axis=1) <= quantiser.radius
    assert (
        (quantiser.keys(differing_bits) == 0).any(axis=(1, 2)) & within_radius
    ).mean() >= 0.9
    if shift < 1:
        assert (
            abs(
                np.unpackbits(quantiser.encode(held_out).view(np.uint8), axis=1).mean(
                    axis=0
                )
                - 0.5
            ).mean()
            < 0.05
        )


def test_recall_against_brute_force_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = normalise_rows(rng.normal(size=(300, 32)))
    dense_cluster = rotate_vectors(rng, np.repeat(originals[-1:], 120, axis=0), 0.995)
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(rng, originals[:200], 0.9001),
            rotate_vectors(rng, originals[200:290], 0.8999),
            dense_cluster,
        ]
    )
    vectors = np.vstack([vectors, dense_cluster[:10]]) * 3
    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = brute_force.connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = sorted(
        cluster_embeddings(
            make_corpus_df(spark, enumerate(vectors.tolist()), SCHEMA), tile_side=32
        ).collect()
    )
    actual_degrees = np.array([row.n_links for row in rows])
    expected_degrees = adjacency.sum(axis=1)
    assert (actual_degrees <= expected_degrees).all() and actual_degrees[
        :200
    ].mean() >= 0.9
    assert actual_degrees[-130:].tolist() == expected_degrees[-130:].tolist()
    for row in rows:
        assert row.component_id == (
            component_ids[row.vec_id] if row.n_links else row.vec_id
        )
        assert row.kept == (row.component_id == row.vec_id)


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    other_rows = [
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.0]),
        (24, [-1.0, -1.0]),
        (25, [1.0]),
    ]
    clusters_df = cluster_embeddings(
        make_corpus_df(
            spark, [*enumerate(invalid_vectors), *duplicate_rows, *other_rows], SCHEMA
        )
    )
    assert to_multiset(clusters_df) == to_multiset(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(invalid_vectors)), 24, 25]
            ),
            *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows),
            (22, 1, 22, True),
            (23, 1, 22, False),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0])]], ids=["empty", "single"])
def test_empty_and_single_row_tables(spark, rows):
    assert to_multiset(
        cluster_embeddings(make_corpus_df(spark, rows, SCHEMA))
    ) == to_multiset([(1, 0, 1, True)] * len(rows))

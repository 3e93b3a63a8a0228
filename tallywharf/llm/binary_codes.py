"""Encode vectors as binary codes for multi-index hashing, using iterative quantisation (ITQ).

Centred vectors are projected onto their principal axes and rotated to lie as close as possible to the vertices of a
hypercube; the signs form the code (Gong and Lazebnik, "Iterative quantization", CVPR 2011). Each rotation produces a
64-bit word. Each word is split into substrings, and each substring keys a hash table (Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", CVPR 2012). Words are added until the target recall is reached.
"""

import math
from typing import NamedTuple

import numpy as np

WORD_BITS = 64

_ROTATION_ITERATIONS = 25
_NUM_TRIALS = 4096
_MAX_CODE_WORDS = 512


class Quantiser(NamedTuple):
    """ITQ model: centre, one projection axis per bit, hash key width and maximum Hamming distance for neighbours."""

    centre: np.ndarray
    axes: np.ndarray
    key_bits: int
    radius: int = 0

    @property
    def keys_per_word(self) -> int:
        return WORD_BITS // self.key_bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words. The axes wrap around if the dimension differs from training."""
        dim_indices = np.arange(vectors.shape[1]) % len(self.centre)
        signs = (normalise_rows(vectors) - self.centre[dim_indices]) @ self.axes[
            dim_indices
        ] > 0
        return np.packbits(signs, axis=1, bitorder="little").view("<u8")

    def keys(self, words: np.ndarray) -> np.ndarray:
        """Split code words into hash table keys along a new last axis."""
        shifts = range(0, self.keys_per_word * self.key_bits, self.key_bits)
        return np.moveaxis(
            np.stack([words >> shift & (1 << self.key_bits) - 1 for shift in shifts]),
            0,
            -1,
        )


def train_quantiser(
    sample: np.ndarray, cosine: float, recall: float, key_bits: int
) -> Quantiser:
    """Learn rotations until pairs with similarity exactly ``cosine`` share a hash key with probability ``recall``.

    Half of ``sample`` is used for training. Recall is measured on the held-out half, by pairing its vectors with
    synthetic neighbours at that cosine similarity.
    """
    rng = np.random.default_rng(0)
    sample = normalise_rows(sample)
    train = sample[::2]
    holdout = sample[len(sample) > 1 :: 2]
    anchors, targets = (
        holdout[rng.integers(len(holdout), size=_NUM_TRIALS)] for _ in range(2)
    )
    orthogonal = targets + rng.normal(scale=0.01, size=anchors.shape)
    orthogonal = normalise_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal

    centre = _fit_centre(train.mean(axis=0), anchors, neighbours, cosine)
    principal_axes = np.zeros((sample.shape[1], WORD_BITS))
    _, eigenvectors = np.linalg.eigh((train - centre).T @ (train - centre))
    principal_axes[:, : sample.shape[1]] = eigenvectors[:, ::-1][:, :WORD_BITS]

    axes = []
    matched = np.zeros(_NUM_TRIALS, bool)
    distances = np.zeros(_NUM_TRIALS)
    while matched.mean() < recall:
        if len(axes) == _MAX_CODE_WORDS:
            raise ValueError(
                f"keys of {key_bits} bits cannot find {recall:.0%} of the pairs at a cosine of {cosine}"
            )
        axes.append(
            principal_axes @ learn_rotation((train - centre) @ principal_axes, rng)
        )
        word_quantiser = Quantiser(centre, axes[-1], key_bits)
        diff_bits = (
            word_quantiser.encode(anchors) ^ word_quantiser.encode(neighbours)
        )[:, 0]
        matched |= (word_quantiser.keys(diff_bits) == 0).any(axis=1)
        distances += np.bitwise_count(diff_bits)
    return Quantiser(
        centre, np.hstack(axes), key_bits, math.ceil(distances.max() + distances.std())
    )


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ROTATION_ITERATIONS
) -> np.ndarray:
    """Fit an ITQ rotation from a random start, alternating sign quantisation with orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and losslessly scale each row by a power of two so that squares don't overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    vectors = rescale_rows(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _fit_centre(
    mean: np.ndarray, anchors: np.ndarray, neighbours: np.ndarray, cosine: float
) -> np.ndarray:
    """Return the largest tested fraction of the mean whose removal widens the average neighbour angle by at most 20%.

    Centring balances the bits, but if all vectors lie in a narrow cone it makes near neighbours appear dissimilar.
    """
    for fraction in (1, 0.75, 0.5, 0.25):
        cosines = (
            normalise_rows(anchors - fraction * mean)
            * normalise_rows(neighbours - fraction * mean)
        ).sum(axis=1)
        if np.arccos(cosines.clip(-1, 1)).mean() <= 1.2 * math.acos(cosine):
            return fraction * mean
    return np.zeros_like(mean)

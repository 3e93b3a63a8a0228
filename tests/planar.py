"""Brute-force geometry in a gnomonic projection, where great circles are straight lines."""

import math
import random

import numpy as np

Ring = list[tuple[float, float]]


def random_ring(
    rng: random.Random, lon: float, lat: float, radius: float, corners: int
) -> Ring:
    """Generate an irregular, usually concave ring around a centre, open or closed and in either winding order."""
    ring = []
    for angle in sorted(rng.uniform(0, math.tau) for _ in range(corners)):
        distance = radius * rng.uniform(0.3, 1)
        ring.append(
            (lon + distance * math.cos(angle), lat + distance * math.sin(angle))
        )
    ring = ring[:: rng.choice([1, -1])]
    return ring + ring[: rng.randrange(2)]


def project(points: Ring | np.ndarray) -> np.ndarray:
    """Project points onto the tangent plane at (0, 0). All must be less than 90 degrees from longitude 0."""
    lon, lat = np.radians(np.asarray(points, dtype=float)).T
    return np.column_stack([np.tan(lon), np.tan(lat) / np.cos(lon)])


def points_in_ring(points: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the projected points inside a projected ring, using the even-odd rule."""
    x, y = points.T
    inside = np.zeros(len(points), dtype=bool)
    for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, -1, axis=0), strict=True):
        if y1 != y2:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            )
    return inside


def intersects(one: Ring, other: Ring) -> bool:
    """Return whether two rings in general position cross or one contains the other."""
    a, b = project(one), project(other)
    return bool(
        (_straddles(a, b) & _straddles(b, a).T).any()
        or points_in_ring(a[:1], b)[0]
        or points_in_ring(b[:1], a)[0]
    )


def estimate_coverage(target_rings: list[Ring], covering_rings: list[Ring]) -> float:
    """Estimate the fraction of the union of ``target_rings`` inside ``covering_rings``, sampling uniformly by area."""
    total_area = covered_area = 0.0
    for index, ring in enumerate(target_rings):
        points, box_area = _sample_box(ring)
        points = points[points_in_ring(points, project(ring))]
        points = points[~_points_in_any_ring(points, target_rings[:index])]
        total_area += box_area * len(points)
        covered_area += box_area * _points_in_any_ring(points, covering_rings).sum()
    return covered_area / total_area


def _sample_box(ring: Ring) -> tuple[np.ndarray, float]:
    (west, south), (east, north) = np.min(ring, axis=0), np.max(ring, axis=0)
    margin = (east - west) ** 2 / 360
    low, high = np.sin(np.radians([south - margin, north + margin]))
    lon, sin_lat = (
        np.random.default_rng(0).uniform((west, low), (east, high), (200_000, 2)).T
    )
    return project(np.column_stack([lon, np.degrees(np.arcsin(sin_lat))])), (
        east - west
    ) * (high - low)


def _points_in_any_ring(points: np.ndarray, rings: list[Ring]) -> np.ndarray:
    return np.any(
        [
            np.zeros(len(points), dtype=bool),
            *(points_in_ring(points, project(ring)) for ring in rings),
        ],
        axis=0,
    )


def _straddles(ring: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a matrix of whether edge j of ``other`` has its endpoints on opposite sides of edge i of ``ring``."""
    edges = (np.roll(ring, -1, axis=0) - ring)[:, None]
    offsets = other[None] - ring[:, None]
    cross_products = edges[..., 0] * offsets[..., 1] - edges[..., 1] * offsets[..., 0]
    return cross_products * np.roll(cross_products, -1, axis=1) < 0

"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

By the triangle inequality, the distances from a vantage point to two close fingerprints differ by
at most the search radius. Each node assigns points within a distance threshold to its inner child
and the rest to its outer child. Outer points within one radius of the threshold are also replicated
to the inner child. Every close pair is then colocated in at least one child, so the two children
never need to be compared with each other.

Replication compounds at each level and is much lower for a small radius. A close pair has at most
half of its differing bits in one of the two fingerprint halves, so one tree is built per half. Each
tree measures distances on its own half and needs only half the radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

MAX_LEAF_SIZE = 256

# Split a node only if its children together have less than this fraction of its candidate pairs.
MAX_PAIR_FRACTION = 0.95

ALL_BITS = 2**64 - 1
HALF_MASKS = (2**32 - 1, 2**64 - 2**32)


@dataclass(frozen=True)
class Split:
    """A node's split rule, based on Hamming distance over the bits in ``mask``."""

    vantage: int
    mask: int
    boundary: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the ``points`` assigned to the inner and outer children."""
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distances <= self.boundary + self.radius, distances > self.boundary


@dataclass(frozen=True)
class ShardTree:
    """Top tree levels, with shards as leaves. ``branches`` maps a node to its split and children."""

    branches: dict[int, tuple[Split, int, int]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, half: int, radius: int, shard_share: float
    ) -> "ShardTree":
        """Split ``sample`` until each shard holds at most ``shard_share`` of it, where possible."""
        branches, stack = {}, [(0, sample)]
        while stack:
            node, points = stack.pop()
            is_oversized = len(points) > shard_share * len(sample)
            if is_oversized and (split := find_best_split(points, half, radius)):
                children = 2 * len(branches) + 1, 2 * len(branches) + 2
                branches[node] = split, *children
                child_points = [points[mask] for mask in split.sides(points)]
                stack += zip(children, child_points, strict=True)
        return cls(branches)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the ID of each non-empty shard and the indices of the ``points`` routed to it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node not in self.branches:
                yield node, indices
                continue
            split, *children = self.branches[node]
            for child, mask in zip(children, split.sides(points[indices]), strict=True):
                if mask.any():
                    stack.append((child, indices[mask]))


def find_best_split(points: np.ndarray, half: int, radius: int) -> Split | None:
    """Return the sampled split with the fewest candidate pairs, or None if none helps enough.

    A vantage point drawn from the data separates clusters. Random vantage points are also tried,
    because near-duplicates are almost equidistant from any member of their own cluster. Full 64-bit
    distance is tried as well, to separate points that barely differ in this ``half``.
    """
    rng = np.random.default_rng(len(points))
    best_split = None
    min_pairs = MAX_PAIR_FRACTION * len(points) ** 2
    vantages = rng.choice(points), *rng.integers(2**64, size=2, dtype=np.uint64)
    metrics = (HALF_MASKS[half], radius // 2), (ALL_BITS, radius)
    for vantage, (mask, overlap) in product(vantages, metrics):
        distances = np.bitwise_count((points ^ vantage) & mask)
        cum_counts = np.cumsum(np.bincount(distances, minlength=65 + overlap))
        n_pairs = cum_counts[overlap:] ** 2 + (len(points) - cum_counts[:65]) ** 2
        boundary = int(n_pairs.argmin())
        if n_pairs[boundary] < min_pairs:
            best_split = Split(int(vantage), mask, boundary, overlap)
            min_pairs = n_pairs[boundary]
    return best_split


def find_close_pairs(
    points: np.ndarray, half: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of pairs at most ``radius`` bits apart. Search both halves to find them all."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        members = points[indices]
        if len(members) > MAX_LEAF_SIZE and (
            split := find_best_split(members, half, radius)
        ):
            stack += (indices[mask] for mask in split.sides(members))
        else:
            for left, right in _find_leaf_pairs(members, radius):
                yield indices[left], indices[right]


def _find_leaf_pairs(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(1, 2**20 // max(len(points), 1))
    for start in range(0, len(points), batch_size):
        distances = np.bitwise_count(
            points[start : start + batch_size, None] ^ points[start:]
        )
        left, right = np.divmod(np.flatnonzero(distances <= radius), distances.shape[1])
        if (is_ordered := left < right).any():
            yield start + left[is_ordered], start + right[is_ordered]

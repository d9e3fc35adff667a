"""Locality-sensitive hashing (LSH) of unit vectors, to avoid all-pairs similarity comparisons."""

import math
from dataclasses import dataclass

import numpy as np

from fleetlife.llm.binary_codes import l2_normalise_rows

MAX_DIRECTIONS = 256
COLLISION_TRIALS = 10_000

# A sampled vector with at least this many near neighbours in the sample seeds a dense cluster.
MIN_CLUSTER_SIZE = 8
NO_CORE = -1


@dataclass(frozen=True)
class Cells:
    """LSH tables, each an independent random partition of the sphere (Andoni et al., 2015).

    Each hash function maps a vector to the nearest of a set of random directions. A table combines
    one or more hashes into a cell ID. ``directions`` has axes (table, hash, dimension, direction).
    """

    directions: np.ndarray

    @classmethod
    def draw(
        cls,
        n_cells: int,
        dimension: int,
        cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> "Cells":
        """Generate enough tables for a pair at ``cosine`` to collide with probability ``recall``."""
        n_hashes = max(math.ceil(math.log(n_cells, MAX_DIRECTIONS)), 1)
        n_directions = math.ceil(n_cells ** (1 / n_hashes))
        left, noise = rng.standard_normal(
            (2, COLLISION_TRIALS, n_directions), np.float32
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        miss_prob = 1 - np.mean(left.argmax(axis=1) == right.argmax(axis=1)) ** n_hashes
        n_tables = math.ceil(math.log(1 - recall, miss_prob)) if miss_prob > 0 else 1
        return cls(
            rng.standard_normal(
                (n_tables, n_hashes, dimension, n_directions), np.float32
            )
        )

    def locate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell IDs, with one row per vector and one column per table."""
        points = unit_vectors.astype(np.float32)
        cell_ids = np.zeros((len(self.directions), len(points)), np.int64)
        for table_cell_ids, table_directions in zip(
            cell_ids, self.directions, strict=True
        ):
            for directions in table_directions:
                table_cell_ids *= directions.shape[1]
                table_cell_ids += (points @ directions).argmax(axis=1)
        return cell_ids.T


@dataclass(frozen=True)
class Cores:
    """Balls around the centroids (``centres``) of dense near-duplicate clusters.

    Each radius is half the angular match threshold. By the triangle inequality, all members of a
    core match each other, so they can be counted without pairwise comparison.
    """

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, cosine: float) -> "Cores":
        """Find one core per dense cluster among the unit vectors in ``sample``."""
        is_similar = sample.astype(np.float32) @ sample.astype(np.float32).T >= cosine
        unassigned = np.ones(len(sample), bool)
        centres = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            in_cluster = is_similar[row] & unassigned
            if unassigned[row] and np.count_nonzero(in_cluster) >= MIN_CLUSTER_SIZE:
                centres.append(sample[in_cluster].mean(axis=0))
                unassigned &= ~in_cluster
        half_angle_cos = math.sqrt((1 + cosine) / 2)
        return cls(
            l2_normalise_rows(np.reshape(centres, (-1, sample.shape[1]))),
            half_angle_cos + 1e-9,
        )

    def locate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each vector, or ``NO_CORE``."""
        in_core = unit_vectors @ self.centres.T >= self.min_cosine
        return np.column_stack([~in_core.any(axis=1), in_core]).argmax(axis=1) + NO_CORE

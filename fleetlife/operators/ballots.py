"""Vectorized traversal of decision trees for a batch of readings within a single task.

Each tree produces a small output vector per reading, in which NaN marks a missing value.
Outputs are stored as a matrix with one row per vector element and one column per reading.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.functions.matrices import take_unchecked
from fleetlife.operators.trees import LEAF

# Index of a flat forest's last node: a sentinel leaf with no mean label, used for missing values.
NO_NODE = -1

# Rows that have reached a leaf stay in the batch until the active fraction drops below this.
MIN_ACTIVE_FRACTION = 0.6


@dataclass(frozen=True)
class DepthPredictions:
    """Outputs the mean label of the deepest node reached within each sorted depth in ``limits``."""

    limits: Sequence[float]

    def at_root(self, mean_label: float) -> list[float]:
        return [mean_label] * len(self.limits)

    def record(self, outputs: np.ndarray, step: "Move") -> None:
        if step.is_last or step.depth + 1 in self.limits:
            child_means = take_unchecked(step.forest.mean_label, step.to)
            limit_idx = bisect_right(self.limits, step.depth)
            for predictions in outputs[
                limit_idx : None if step.is_last else limit_idx + 1
            ]:
                predictions[step.rows] = child_means


@dataclass(frozen=True)
class FeatureContributions:
    """Outputs the root and leaf mean labels and each feature's contribution to their difference."""

    n_features: int

    def at_root(self, mean_label: float) -> list[float]:
        return [mean_label, mean_label, *[0.0] * self.n_features]

    def record(self, outputs: np.ndarray, step: "Move") -> None:
        moved = step.to != step.at
        rows = step.rows[moved]
        child_means = step.forest.mean_label[step.to[moved]]
        outputs[2 + step.forest.feature[step.at[moved]], rows] += (
            child_means - outputs[1, rows]
        )
        outputs[1, rows] = child_means
        outputs[:, rows[np.isnan(child_means)]] = np.nan


TreeOutput = DepthPredictions | FeatureContributions


@dataclass(frozen=True)
class Move:
    """One traversal step, taking ``rows`` from nodes ``at`` to nodes ``to`` (equal at a leaf).

    ``depth`` is the depth of the split nodes. If ``is_last`` is set, finished rows are removed
    from the batch after this step.
    """

    forest: "FlatForest"
    depth: int
    rows: np.ndarray
    at: np.ndarray
    to: np.ndarray
    is_last: bool


@dataclass(frozen=True)
class FlatForest:
    """Trees, or one subtree of each, stored as arrays in which nodes are referenced by index.

    Both child pointers of a leaf point to the leaf itself.
    """

    tree_ids: np.ndarray
    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    mean_label: np.ndarray
    next_piece: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "FlatForest":
        """Build a flat forest from a node table that includes ``piece_pos`` and ``is_cut``."""
        trees, positions = (pc.unique(nodes[name]) for name in ("tree_id", "node_pos"))
        tree_offsets = pc.multiply(pc.index_in(nodes["tree_id"], trees), len(positions))
        node_keys, left, right = (
            pc.add(tree_offsets, pc.index_in(nodes[name], positions))
            for name in ("node_pos", "left_pos", "right_pos")
        )
        child_idx = pc.index_in(
            pa.chunked_array(left.chunks + right.chunks, left.type), node_keys
        )
        children = child_idx.fill_null(LEAF).to_numpy().reshape(2, -1).T.copy()
        terminals = np.flatnonzero(
            nodes["is_cut"].to_numpy() | (children[:, 0] == LEAF)
        )
        feature = nodes["feature_nr"].to_numpy().astype(np.int32) - 1
        children[terminals], feature[terminals] = terminals[:, None], 0
        roots = np.flatnonzero(pc.equal(nodes["node_pos"], nodes["piece_pos"]))
        tree_ids = nodes["tree_id"].take(roots).to_numpy()
        return cls(
            np.sort(tree_ids),
            roots[np.argsort(tree_ids)],
            np.pad(children.ravel(), (0, 2), constant_values=NO_NODE),
            np.pad(feature, (0, 1)),
            np.pad(nodes["threshold"].to_numpy(), (0, 1)),
            np.append(nodes["mean_label"].to_numpy(), np.nan),
            np.append(
                pc.if_else(nodes["is_cut"], nodes["node_pos"], LEAF).to_numpy(), LEAF
            ),
        )

    def poll(
        self, x: np.ndarray, spec: TreeOutput
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each tree's id, its outputs for the rows of ``x``, and each row's next subtree."""
        for tree_id, root in zip(self.tree_ids, self.roots, strict=True):
            outputs = np.array(spec.at_root(self.mean_label[root]))[:, None].repeat(
                len(x), 1
            )
            yield tree_id, outputs, self.walk(root, 0, x, spec, outputs)

    def walk(
        self,
        root: int,
        depth: int,
        x: np.ndarray,
        spec: TreeOutput,
        outputs: np.ndarray,
    ) -> np.ndarray:
        """Traverse from ``root``, updating ``outputs``. Return each row's next subtree, or -1."""
        rows, nodes = np.arange(len(x)), np.full(len(x), root)
        values, final_nodes, offsets = x.ravel(), nodes.copy(), rows * x.shape[1]
        while len(rows):
            value = values[offsets + take_unchecked(self.feature, nodes)]
            child_slots = nodes + nodes
            child_slots += value > take_unchecked(self.threshold, nodes)
            next_nodes = take_unchecked(self.children, child_slots).astype(np.intp)
            is_active = next_nodes != nodes
            next_nodes[is_active & np.isnan(value)] = NO_NODE
            should_compact = np.count_nonzero(is_active) < MIN_ACTIVE_FRACTION * len(
                rows
            )
            spec.record(
                outputs, Move(self, depth, rows, nodes, next_nodes, should_compact)
            )
            nodes = next_nodes
            if should_compact:
                final_nodes[rows], active = nodes, np.flatnonzero(is_active)
                rows, nodes, offsets = (
                    take_unchecked(a, active) for a in (rows, nodes, offsets)
                )
            depth += 1
        return self.next_piece[final_nodes]


def tree_output_width(spec: TreeOutput) -> int:
    """Return the length of a tree's output vector."""
    return len(spec.at_root(0.0))


def counted(outputs: np.ndarray) -> np.ndarray:
    """Return ``outputs`` with NaN replaced by 0, stacked on top of its 0/1 validity mask."""
    is_valid = ~np.isnan(outputs)
    return np.vstack([np.where(is_valid, outputs, 0.0), is_valid])

"""Histogram-based split finding for regression trees, using label sums per node, feature and bin.

Histograms can be built within one task or aggregated across tasks. A row's bootstrap count
(``draws``) and a node's candidate features are derived by hashing the seed, the tree ID and that
row or node. A tree is therefore independent of the partitioning and of the trees grown with it.

The children of the node at position ``p`` are at ``2 p + 1`` and ``2 p + 2``.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetlife.functions.matrices import take_unchecked
from fleetlife.operators.trees import LEAF

# Maximum number of nodes to build histograms for at a time.
NODE_BATCH_SIZE = 512

# Rows are processed in batches of this size so that intermediate results stay in the CPU cache.
ROW_BATCH_SIZE = 2**15

# Nodes with at least this many rows are aggregated individually; smaller nodes are batched.
LARGE_NODE_ROWS = 2**11

# Approximate total rows per batch of small nodes. Each batch is fully grown before the next.
SMALL_NODE_BATCH_ROWS = 2**17

# Nodes with at least this fraction of a block's rows are routed by boolean mask instead of indices.
MIN_MASKED_FRACTION = 0.1

# Below this many rows per node, aggregating both children is faster than histogram subtraction.
MIN_ROWS_TO_SUBTRACT = 128

# Rounding-error tolerance: for impurity relative to the squared mean label, for gain to impurity.
NOISE_TOLERANCE = 1e-13

# A float64 represents integers of up to this many bits exactly.
FLOAT64_PRECISION_BITS = 53

# Exceeds the weighted sum of ROW_BATCH_SIZE uint8 labels, so draws can be packed as its multiples.
SMALL_LABELS_SCALE = 2.0**30

NODE_FIELDS = [
    ("tree_id", "i8"),
    ("node_pos", "i8"),
    ("feature", "i2"),
    ("last_left_bin", "i2"),
    ("weight", "f8"),
    ("left_weight", "f8"),
    ("impurity", "f8"),
    ("mean_label", "f8"),
]


def _poisson_quantiles(count: int) -> np.ndarray:
    cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
    return np.searchsorted(cdf, (np.arange(count) + 0.5) / count).astype(np.uint8)


# Lookup table from a 16-bit hash to a Poisson(1) bootstrap count.
POISSON_LOOKUP = _poisson_quantiles(2**16)


@dataclass(frozen=True)
class Drawn:
    """A tree's sampled rows: their ``bins`` and the ``terms`` they contribute to a node's sums.

    The terms are ``draws``, ``draws * label`` and ``draws * label**2``. If ``scale`` is set, the
    first two are packed into one float as its integer and fractional parts. This halves the
    aggregation work and is only used for integer labels whose sums lose no precision.
    """

    bins: np.ndarray
    terms: np.ndarray
    scale: float | None

    @classmethod
    def of(cls, bins: np.ndarray, labels: np.ndarray, draws: np.ndarray) -> "Drawn":
        terms = np.empty((3, len(draws)))
        terms[0], terms[2] = draws, labels
        np.multiply(terms[0], terms[2], out=terms[1])
        terms[2] *= terms[1]
        bins = np.ascontiguousarray(bins)
        if labels.dtype.kind == "u":
            weight, label_sum = map(int, terms[:2].sum(axis=1))
            if weight.bit_length() + label_sum.bit_length() <= FLOAT64_PRECISION_BITS:
                scale = 2.0 ** label_sum.bit_length()
                terms[1] *= 1 / scale
                terms[1] += terms[0]
                return cls(bins, terms[1:], scale)
        return cls(bins, terms, None)

    def take(self, rows: np.ndarray) -> "Drawn":
        return Drawn(
            take_unchecked(self.bins, rows),
            take_unchecked(self.terms, rows, axis=1),
            self.scale,
        )

    def apart(self, sums: np.ndarray) -> np.ndarray:
        """Unpack the sums of all terms but the last into a new array of weights and label sums."""
        if self.scale is None:
            return sums.copy()
        unpacked = np.empty((2, *sums.shape[1:]))
        np.subtract(sums[0], np.floor(sums[0], out=unpacked[0]), out=unpacked[1])
        unpacked[1] *= self.scale
        return unpacked

    def label_sums(self, node_idx: np.ndarray, n_nodes: int) -> np.ndarray:
        """Return the weight (total draws), label sum and sum of squared labels for each node."""
        sums = np.array([np.bincount(node_idx, term, n_nodes) for term in self.terms])
        return np.vstack([self.apart(sums[:-1]), sums[-1]])


@dataclass(frozen=True)
class BinnedRows:
    """Row-major ``bins`` and their feature-major ``columns``, with labels and one tree's draws."""

    bins: np.ndarray
    columns: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    def fields(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return the bins, labels and draws at the indices ``rows``."""
        return [
            take_unchecked(field, rows)
            for field in (self.bins, self.labels, self.draws)
        ]

    def node_sums(
        self, rows: np.ndarray, features: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Aggregate the rows at the indices ``rows`` into one flat array.

        It holds the three ``label_sums``, then the weights and label sums by feature and bin.
        """
        return sum(
            self._sums(rows[batch], features, n_bins)
            for batch in _iter_row_slices(len(rows))
        )

    def _sums(self, rows: np.ndarray, features: np.ndarray, n_bins: int) -> np.ndarray:
        if 2 * len(features) > len(self.columns):
            columns = take_unchecked(self.bins, rows).T[features]
        else:
            columns = [
                take_unchecked(self.columns[feature], rows) for feature in features
            ]
        labels = take_unchecked(self.labels, rows)
        draws = take_unchecked(self.draws, rows)
        if labels.dtype != np.uint8:
            weighted = draws * labels.astype(float)
            totals = draws.sum(), weighted.sum(), (weighted * labels).sum()
            sums = [
                _sum_by_bin(columns, term, n_bins)
                for term in (draws.astype(float), weighted)
            ]
        else:
            weighted = np.multiply(draws, labels, dtype=np.int32)
            packed = draws * SMALL_LABELS_SCALE
            packed += weighted
            totals = (
                *divmod(packed.sum(), SMALL_LABELS_SCALE),
                (weighted * labels).sum(),
            )
            packed_sums = _sum_by_bin(columns, packed, n_bins)
            weights = np.floor(packed_sums / SMALL_LABELS_SCALE)
            sums = weights, packed_sums - weights * SMALL_LABELS_SCALE
        return np.concatenate([totals, *sums], axis=None)


@dataclass(frozen=True)
class TreeGrower:
    """Grows a forest's trees. ``edges`` holds each feature's upper bin edges, the last infinite."""

    edges: np.ndarray
    features_per_split: int
    max_depth: int
    bootstrap: bool
    seed: int
    label_type: str = "f8"

    @property
    def tries_all(self) -> bool:
        return self.features_per_split == len(self.edges)

    def binned(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Discretise the feature ``columns`` into bin indices, by row and feature."""
        bin_indices = map(np.searchsorted, self.edges, columns)
        return np.column_stack([bins.astype(np.uint8) for bins in bin_indices])

    def draws(self, tree_id: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap count for the tree, or all ones without bootstrapping."""
        draws = np.ones(len(row_hashes), np.uint8)
        if self.bootstrap:
            for batch in _iter_row_slices(len(draws)):
                buckets = self._hash(tree_id, row_hashes[batch]) >> 48
                draws[batch] = take_unchecked(POISSON_LOOKUP, buckets.view(np.int64))
        return draws

    def histograms(
        self, nodes: np.ndarray, node_idx: np.ndarray, rows: Drawn
    ) -> np.ndarray:
        """Sum all terms but the last by candidate feature, bin and node.

        Row ``i`` belongs to ``nodes[node_idx[i]]``. If all features are candidates, they keep their
        original order.
        """
        n_features, n_bins = self.edges.shape
        n_cells = n_bins * len(nodes)
        cell_type = np.min_scalar_type(n_cells).type
        candidates = None if self.tries_all else self._candidates(nodes).T.copy()
        sums = np.zeros((len(rows.terms) - 1, self.features_per_split, n_cells))
        for batch in _iter_row_slices(len(node_idx)):
            bins, batch_node_idx = rows.bins[batch], node_idx[batch]
            if self.tries_all:
                columns = bins.T.copy()
            elif len(nodes) == 1:
                columns = bins.T[candidates[:, 0]]
            else:
                row_starts = np.arange(0, bins.size, n_features)
                columns = (
                    _gather_bins(bins, row_starts, features, batch_node_idx)
                    for features in candidates
                )
            node_offsets = batch_node_idx.astype(cell_type)
            for column_idx, column in enumerate(columns):
                cells = column * cell_type(len(nodes)) + node_offsets
                for term_idx, term in enumerate(rows.terms[:-1, batch]):
                    sums[term_idx, column_idx] += np.bincount(cells, term, n_cells)
        return sums.reshape(len(sums), -1, n_bins, len(nodes))

    def summed_features(self, tree_id: int, positions: list[int]) -> np.ndarray:
        """Return the candidate features of the nodes at ``positions``, in histogram order."""
        nodes = leaves(tree_id, positions, np.zeros((3, len(positions))))
        if self.tries_all:
            return np.tile(np.arange(len(self.edges)), (len(nodes), 1))
        return self._candidates(nodes)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the ``nodes`` that are impure and have not reached ``max_depth``."""
        is_impure = nodes["impurity"] > NOISE_TOLERANCE * nodes["mean_label"] ** 2
        return is_impure & (nodes["node_pos"] < 2**self.max_depth - 1)

    def split(self, nodes: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Return a copy of the leaf ``nodes`` with each best split applied if its gain is positive.

        ``histograms`` must hold unpacked weights and label sums, and is overwritten in place.
        """
        n_bins = self.edges.shape[1]
        node_idx = np.arange(len(nodes))
        cumulative = histograms.reshape(2, -1, n_bins, len(nodes))
        for bin_idx in range(1, n_bins):
            cumulative[:, :, bin_idx] += cumulative[:, :, bin_idx - 1]
        left_weight, left_sum = cumulative
        weight_product = nodes["weight"].copy() - left_weight
        weight_product *= left_weight
        is_valid_split = weight_product > 0
        left_sum -= left_weight * nodes["mean_label"].copy()
        gain = np.square(left_sum, out=left_sum)
        gain /= np.maximum(weight_product, 1, out=weight_product)
        gain *= is_valid_split
        candidates = self._candidates(nodes)
        max_gains = gain.max(axis=1).T
        best_candidate = (
            max_gains[node_idx[:, None], candidates] if self.tries_all else max_gains
        ).argmax(axis=1)
        feature = candidates[node_idx, best_candidate]
        hist_idx = feature if self.tries_all else best_candidate
        split_bin = gain[hist_idx, :, node_idx].argmax(axis=1)
        should_split = self.may_split(nodes) & (
            max_gains[node_idx, hist_idx] > NOISE_TOLERANCE * nodes["impurity"]
        )
        result = nodes.copy()
        result["feature"], result["last_left_bin"] = (
            np.where(should_split, feature, LEAF),
            split_bin,
        )
        result["left_weight"] = left_weight[hist_idx, split_bin, node_idx]
        return result

    def subtree(self, tree_id: int, position: int, binned: BinnedRows) -> np.ndarray:
        """Grow the whole subtree rooted at ``position`` from all the rows that reach it."""
        node_arrays, small_nodes = self._split_large_nodes(tree_id, position, binned)
        for positions, node_idx, rows in _batch_nodes(small_nodes):
            node_arrays.append(
                self.grow(tree_id, positions, Drawn.of(*binned.fields(rows)), node_idx)
            )
        return np.concatenate(node_arrays)

    def grow(
        self,
        tree_id: int,
        roots: np.ndarray | int,
        rows: Drawn,
        node_idx: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Grow the subtrees at ``roots`` together. Row ``i`` starts in ``roots[node_idx[i]]``."""
        node_arrays = []
        stack = [
            (
                np.atleast_1d(roots),
                np.full(len(rows.bins), node_idx, np.intp),
                rows,
                None,
            )
        ]
        while stack:
            positions, node_idx, rows, parent_sums = stack.pop()
            nodes = leaves(
                tree_id, positions, rows.label_sums(node_idx, len(positions))
            )
            is_valid = positions != LEAF
            is_splittable = is_valid & self.may_split(nodes)
            node_arrays.append(nodes[is_valid & ~is_splittable])
            if not is_splittable.any():
                continue
            derived_sums = (
                None
                if parent_sums is None
                else self._from_parents(parent_sums, nodes, node_idx, rows)
            )
            for batch, batch_node_idx, batch_rows in _batch_slots(
                is_splittable, node_idx, rows
            ):
                if derived_sums is None:
                    sums = self.histograms(nodes[batch], batch_node_idx, batch_rows)
                else:
                    sums = take_unchecked(derived_sums, batch, axis=-1)
                split_nodes = self.split(nodes[batch], rows.apart(sums))
                children = 2 * split_nodes["node_pos"][:, None] + [1, 2]
                children[split_nodes["feature"] == LEAF] = LEAF
                _move_to_children(split_nodes, batch_node_idx, batch_rows.bins)
                node_arrays.append(split_nodes)
                is_large = len(batch_node_idx) >= MIN_ROWS_TO_SUBTRACT * len(batch)
                cached_sums = (
                    sums if self.tries_all and rows.scale and is_large else None
                )
                stack.append(
                    (children.ravel(), batch_node_idx, batch_rows, cached_sums)
                )
        return np.concatenate(node_arrays)

    def node_table(self, nodes: np.ndarray) -> pa.Table:
        """Convert ``nodes`` to a table with child positions and thresholds in feature units."""
        position = nodes["node_pos"]
        feature = nodes["feature"]
        split_columns = {
            "left_pos": 2 * position + 1,
            "right_pos": 2 * position + 2,
            "feature_nr": feature.astype(np.int32) + 1,
            "threshold": self.edges[feature, nodes["last_left_bin"]],
        }
        return pa.table(
            {name: nodes[name].copy() for name in ("tree_id", "node_pos")}
            | {
                name: np.where(feature == LEAF, LEAF, values)
                for name, values in split_columns.items()
            }
            | {
                name: nodes[name].copy()
                for name in ("weight", "impurity", "mean_label")
            }
        )

    def _split_large_nodes(
        self, tree_id: int, position: int, binned: BinnedRows
    ) -> tuple[list[np.ndarray], dict[int, np.ndarray]]:
        """Split large nodes from ``position`` down; return them and each small node's row indices.

        Each large node keeps its own row indices, which avoids a per-row lookup of candidate
        features. If all features are candidates and labels are integers, the larger child's
        histogram is computed by subtracting its sibling's from the parent's.
        """
        n_bins = self.edges.shape[1]
        columns = binned.columns
        can_subtract = self.tries_all and binned.labels.dtype.kind == "u"
        node_arrays, small_nodes, level, sums = (
            [],
            {},
            {position: np.arange(len(binned.bins))},
            {},
        )
        while True:
            small_nodes |= {
                pos: rows for pos, rows in level.items() if len(rows) < LARGE_NODE_ROWS
            }
            large_nodes = sorted(
                level.keys() - small_nodes.keys(), key=lambda pos: len(level[pos])
            )
            if not large_nodes:
                return node_arrays, small_nodes
            parent_sums, sums = sums, {}
            for pos, features in zip(
                large_nodes, self.summed_features(tree_id, large_nodes), strict=True
            ):
                sibling = pos + 1 if pos % 2 else pos - 1
                if pos >= 2**self.max_depth - 1:
                    sums[pos] = binned.node_sums(level[pos], features[:0], n_bins)
                elif can_subtract and sibling in sums:
                    sums[pos] = parent_sums[(pos - 1) // 2] - sums[sibling]
                elif can_subtract and sibling in small_nodes:
                    sibling_sums = binned.node_sums(
                        small_nodes[sibling], features, n_bins
                    )
                    sums[pos] = parent_sums[(pos - 1) // 2] - sibling_sums
                else:
                    sums[pos] = binned.node_sums(level[pos], features, n_bins)
            by_node = np.array([*sums.values()]).T.copy()
            nodes = leaves(tree_id, large_nodes, by_node[:3])
            node_arrays.append(
                self.split(nodes, by_node[3:]) if len(by_node) > 3 else nodes
            )
            rules, parent_rows, level = _get_split_rules(node_arrays[-1]), level, {}
            for pos, (feature, last_left_bin) in rules.items():
                if feature != LEAF:
                    goes_right = (
                        take_unchecked(columns[feature], parent_rows[pos])
                        > last_left_bin
                    )
                    level[2 * pos + 1] = take_unchecked(
                        parent_rows[pos], (~goes_right).nonzero()[0]
                    )
                    level[2 * pos + 2] = take_unchecked(
                        parent_rows[pos], goes_right.nonzero()[0]
                    )

    def _from_parents(
        self,
        parent_sums: np.ndarray,
        nodes: np.ndarray,
        node_idx: np.ndarray,
        rows: Drawn,
    ) -> np.ndarray:
        """Build sibling histograms: sum the lower-weight child and subtract it from the parent."""
        smaller = np.arange(0, len(nodes), 2) + (
            nodes["weight"][1::2] < nodes["weight"][::2]
        )
        is_smaller = np.zeros(len(nodes), bool)
        is_smaller[smaller] = True
        row_idx = np.flatnonzero(take_unchecked(is_smaller, node_idx))
        sums = self.histograms(
            nodes[smaller], take_unchecked(node_idx, row_idx) >> 1, rows.take(row_idx)
        )
        order = np.arange(len(nodes)) // 2 + len(smaller) * ~is_smaller
        return take_unchecked(
            np.concatenate([sums, parent_sums - sums], axis=-1), order, axis=-1
        )

    def _candidates(self, nodes: np.ndarray) -> np.ndarray:
        features = np.arange(len(self.edges))
        sort_keys = self._hash(
            ~nodes["tree_id"][0], nodes["node_pos"][:, None] << 16 | features
        )
        return np.argsort(sort_keys, axis=1)[:, : self.features_per_split]

    def _hash(self, stream: int, values: np.ndarray) -> np.ndarray:
        seed, stream = np.array([[self.seed], [stream]], np.int64).view(np.uint64)
        return _splitmix64_mix(
            values.view(np.uint64) + _splitmix64_mix(_splitmix64_mix(seed) + stream)
        )


def leaves(tree_id: int, positions: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Create leaf nodes at ``positions`` from their ``label_sums``."""
    nodes = np.zeros(len(positions), NODE_FIELDS)
    mean, mean_square = sums[1:] / np.maximum(sums[0], 1)
    nodes["tree_id"], nodes["node_pos"], nodes["feature"] = tree_id, positions, LEAF
    nodes["weight"], nodes["mean_label"] = sums[0], mean
    nodes["impurity"] = np.maximum(mean_square - mean**2, 0)
    return nodes


def to_feature_major(bins: np.ndarray) -> np.ndarray:
    """Transpose ``bins`` from row-major to feature-major layout."""
    columns = np.empty(bins.shape[::-1], bins.dtype)
    for batch in _iter_row_slices(len(bins)):
        columns[:, batch] = bins[batch].T
    return columns


def route(
    top_nodes: np.ndarray, targets: Iterable[int], columns: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Route ``rows`` through one tree's ``top_nodes`` and return the row indices for each target.

    ``rows`` is an index array or a boolean mask, and ``columns`` holds the feature-major bins.
    Branches that lead to no target are skipped, and targets that receive no rows are omitted.
    """
    rules = _get_split_rules(top_nodes)
    path_nodes = set()
    for position in targets:
        while position >= 0 and position not in path_nodes:
            path_nodes.add(position)
            position = (position - 1) // 2
    node_rows = {}
    stack = [(0, rows)] if path_nodes else []
    while stack:
        position, rows = stack.pop()
        is_mask = rows.dtype == bool
        if is_mask and (
            position not in rules
            or np.count_nonzero(rows) < MIN_MASKED_FRACTION * len(rows)
        ):
            rows, is_mask = rows.nonzero()[0], False
        if not len(rows):
            continue
        if position not in rules:
            node_rows[position] = rows
            continue
        feature, last_left_bin = rules[position]
        bins = columns[feature] if is_mask else take_unchecked(columns[feature], rows)
        goes_right = bins > last_left_bin
        for child, in_child in enumerate((~goes_right, goes_right), 2 * position + 1):
            if child in path_nodes:
                child_rows = (
                    rows & in_child
                    if is_mask
                    else take_unchecked(rows, in_child.nonzero()[0])
                )
                stack.append((child, child_rows))
    return node_rows


def _iter_row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROW_BATCH_SIZE)
        for start in range(0, n_rows, ROW_BATCH_SIZE)
    )


def _sum_by_bin(
    columns: Sequence[np.ndarray], term: np.ndarray, n_bins: int
) -> np.ndarray:
    """Sum ``term`` by column and bin.

    With enough rows, columns are paired into a joint 2D histogram whose marginals give their sums.
    """
    sums = np.empty((len(columns), n_bins))
    ones = np.ones(n_bins)
    n_paired = len(columns) // 2 * 2 if len(term) > 2 * n_bins**2 else 0
    for i in range(0, n_paired, 2):
        cells = columns[i] * np.uint16(n_bins)
        cells += columns[i + 1]
        joint_hist = np.bincount(cells, term, n_bins**2).reshape(n_bins, n_bins)
        sums[i], sums[i + 1] = joint_hist @ ones, ones @ joint_hist
    for i in range(n_paired, len(columns)):
        sums[i] = np.bincount(columns[i], term, n_bins)
    return sums


def _get_split_rules(nodes: np.ndarray) -> dict[int, list[int]]:
    return {
        pos: rule
        for pos, *rule in nodes[["node_pos", "feature", "last_left_bin"]].tolist()
    }


def _batch_nodes(
    node_rows: Mapping[int, np.ndarray],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (node positions, node index of each row, row indices) for each batch of nodes."""
    positions = np.array([*node_rows])
    sizes = np.array([*map(len, node_rows.values())])
    batch_ids = sizes.cumsum() // SMALL_NODE_BATCH_ROWS
    for batch_id in np.unique(batch_ids):
        batch = np.flatnonzero(batch_ids == batch_id)
        node_idx = np.repeat(np.arange(len(batch)), sizes[batch])
        yield positions[batch], node_idx, np.concatenate(
            [node_rows[pos] for pos in positions[batch]]
        )


def _batch_slots(
    is_selected: np.ndarray, node_idx: np.ndarray, rows: Drawn
) -> Iterator[tuple[np.ndarray, np.ndarray, Drawn]]:
    """Group the selected nodes into batches of up to ``NODE_BATCH_SIZE``.

    Yield each batch's node indices, each row's node index within the batch, and the batch's rows.
    """
    selected = np.flatnonzero(is_selected)
    if len(selected) == len(is_selected) <= NODE_BATCH_SIZE:
        yield selected, node_idx, rows
        return
    for batch in np.array_split(selected, math.ceil(len(selected) / NODE_BATCH_SIZE)):
        in_batch = np.zeros(len(is_selected), bool)
        in_batch[batch] = True
        row_idx = np.flatnonzero(take_unchecked(in_batch, node_idx))
        yield batch, take_unchecked(
            np.cumsum(in_batch) - 1, take_unchecked(node_idx, row_idx)
        ), rows.take(row_idx)


def _gather_bins(
    bins: np.ndarray, row_starts: np.ndarray, features: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    """Return, for each row ``i``, its bin for the feature ``features[node_idx[i]]``."""
    flat_idx = take_unchecked(features, node_idx)
    flat_idx += row_starts
    return take_unchecked(bins.ravel(), flat_idx)


def _move_to_children(
    nodes: np.ndarray, node_idx: np.ndarray, bins: np.ndarray
) -> None:
    """Update each row's node index ``i`` in place to ``2 i`` (left) or ``2 i + 1`` (right)."""
    features = np.maximum(nodes["feature"], 0).astype(np.intp)
    split_bins = nodes["last_left_bin"].astype(np.uint8)
    for batch in _iter_row_slices(len(node_idx)):
        idx = node_idx[batch]
        row_starts = np.arange(0, bins[batch].size, bins.shape[1])
        goes_right = _gather_bins(
            bins[batch], row_starts, features, idx
        ) > take_unchecked(split_bins, idx)
        idx += idx
        idx += goes_right


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the finaliser of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values

"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from fleetlife.sources.tables import get_table_path

STEADY_SENSORS = [
    f"sns_{k}" for k in (2, 3, 4, 6, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21)
]
SCREENED_SENSORS = sorted([*STEADY_SENSORS, "sns_10"], key=lambda name: int(name[4:]))
SMOOTHED_FEATURES = [
    *STEADY_SENSORS,
    "roll_11",
    "roll_4",
    "roll_11_sq",
    "roll_11_x_4",
    "roll_4_sq",
]
LEVELS = (8, 9, 13, 14)
TRENDS = (4, 7, 11, 12, 15, 17, 20, 21)
REGIME_FEATURES = [f"z_{k}" for k in LEVELS] + [f"roll_{k}" for k in TRENDS]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(get_table_path(data_dir, name)).drop_duplicates()


def labelled(data_dir: str, name: str) -> pd.DataFrame:
    """Load readings sorted by unit and cycle, with the capped RUL as their label."""
    readings = table(data_dir, name).sort_values(
        ["unit_nr", "cycle"], ignore_index=True
    )
    rul = readings.groupby("unit_nr").cycle.transform("max") - readings.cycle
    if name.endswith("test"):
        truth = (
            table(data_dir, "unit_truth").set_index("unit_nr").rul_last.astype(float)
        )
        rul = rul + readings.unit_nr.map(truth)
    return readings.assign(label=rul.clip(upper=125))


def trailing_mean(
    readings: pd.DataFrame, column: str, window=5, min_periods=1
) -> pd.Series:
    grouped = readings.groupby("unit_nr")[column]
    return grouped.rolling(window, min_periods=min_periods).mean().droplevel(0)


def smoothed(readings: pd.DataFrame) -> pd.DataFrame:
    a = trailing_mean(readings, "sns_11")
    b = trailing_mean(readings, "sns_4")
    return readings.assign(
        roll_11=a, roll_4=b, roll_11_sq=a**2, roll_11_x_4=a * b, roll_4_sq=b**2
    )


def build_regime_features(readings: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    """Filter readings to the regimes seen in ``train`` and add the twelve regime features."""

    def get_regime_keys(rows: pd.DataFrame) -> pd.Series:
        settings = (
            np.column_stack([rows.os_1.round(), (10 * rows.os_2).round(), rows.os_3])
            + 0.0
        )
        return pd.Series(list(map(repr, settings.tolist())), index=rows.index)

    train_by_regime = train.groupby(get_regime_keys(train))
    seen_df = readings[get_regime_keys(readings).isin(train_by_regime.groups)].copy()
    regime_keys = get_regime_keys(seen_df)
    for k in LEVELS + TRENDS:
        values = train_by_regime[f"sns_{k}"]
        stddev = values.std().where(values.nunique() > 1)
        seen_df[f"z_{k}"] = (
            seen_df[f"sns_{k}"] - regime_keys.map(values.mean())
        ) / regime_keys.map(stddev)
    return seen_df.assign(
        **{f"roll_{k}": trailing_mean(seen_df, f"z_{k}") for k in TRENDS}
    )


def assign_folds_greedily(unit_sizes: dict, k: int = 5) -> dict:
    fold_sizes, folds = [0] * k, {}
    for unit in sorted(unit_sizes, key=lambda unit: (-unit_sizes[unit], unit)):
        folds[unit] = fold_sizes.index(min(fold_sizes))
        fold_sizes[folds[unit]] += unit_sizes[unit]
    return folds


def add_folds(readings: pd.DataFrame) -> pd.DataFrame:
    folds = assign_folds_greedily(readings.groupby("unit_nr").size().to_dict())
    return readings.assign(fold=readings.unit_nr.map(folds))


class LinearModel:
    """Least-squares regression, solved by SVD of the standardized design matrix."""

    def __init__(self, train: pd.DataFrame, features: list[str]):
        train = train.dropna(subset=[*features, "label"])
        x = train[features]
        self.features = features
        self.n_rows = len(train)
        self.intercept = train.label.mean()
        self.mean = x.mean()
        self.scale = x.std(ddof=0).where(x.nunique() > 1, np.inf)
        self.weights = np.linalg.lstsq(
            self._design(train), train.label - self.intercept
        )[0]

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        return ((rows[self.features] - self.mean) / self.scale).to_numpy()

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return (self._design(rows) * self.weights).sum(axis=1) + self.intercept

    def rmse(self, rows: pd.DataFrame) -> float:
        return rmse(rows.assign(prediction=self.predict(rows)))


def rmse(predictions: pd.DataFrame) -> float:
    return float(np.sqrt(((predictions.prediction - predictions.label) ** 2).mean()))


class Tree:
    """A single decision tree from a node table, traversed recursively."""

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = {node.node_pos: node for node in nodes.itertuples(index=False)}

    def cost(self, position: int) -> float:
        return (
            self.nodes[position].weight
            * self.nodes[position].impurity
            / self.nodes[0].weight
        )

    def children(self, position: int, collapsed=()) -> tuple:
        node = self.nodes[position]
        is_leaf = node.left_pos == -1 or position in collapsed
        return () if is_leaf else (node.left_pos, node.right_pos)

    def below(self, position: int, collapsed) -> list[int]:
        subtrees = (
            self.below(child, collapsed) for child in self.children(position, collapsed)
        )
        return sum(subtrees, [position])

    def leaves(self, position: int, collapsed) -> list[int]:
        return [
            p
            for p in self.below(position, collapsed)
            if not self.children(p, collapsed)
        ]

    def pruning_path(self) -> list[tuple]:
        collapsed, alpha, steps = set(), 0.0, []
        while True:
            leaves = self.leaves(0, collapsed)
            steps.append((len(steps), alpha, sum(map(self.cost, leaves)), len(leaves)))
            effective_alphas = {}
            for split in set(self.below(0, collapsed)) - set(leaves):
                split_leaves = self.leaves(split, collapsed)
                effective_alphas[split] = (
                    self.cost(split) - sum(map(self.cost, split_leaves))
                ) / (len(split_leaves) - 1)
            if not effective_alphas:
                return steps
            alpha = min(effective_alphas.values())
            collapsed |= {
                split
                for split, split_alpha in effective_alphas.items()
                if split_alpha <= alpha + 1e-9
            }

    def pruned(self, alpha: float) -> list[tuple]:
        collapsed = set()

        def prune_subtree(position: int) -> float:
            leaf_cost = self.cost(position) + alpha
            split_cost = sum(map(prune_subtree, self.children(position)))
            if self.children(position) and split_cost < leaf_cost - 1e-9:
                return split_cost
            collapsed.add(position)
            return leaf_cost

        prune_subtree(0)
        leaf_fields = {
            "left_pos": -1,
            "right_pos": -1,
            "sensor_nr": -1,
            "threshold": -1.0,
        }
        return [
            self.nodes[p]._replace(**leaf_fields) if p in collapsed else self.nodes[p]
            for p in self.below(0, collapsed)
        ]

    def vote(self, values, max_depth=None) -> float:
        node, depth = self.nodes[0], 0
        while node.left_pos != -1 and depth != max_depth:
            value = values[node.sensor_nr - 1]
            if np.isnan(value):
                return np.nan
            node = self.nodes[
                node.left_pos if value <= node.threshold else node.right_pos
            ]
            depth += 1
        return node.mean_label


def compute_pruning_paths(nodes: pd.DataFrame) -> pd.DataFrame:
    trees = nodes.groupby(["forest_id", "tree_id"])
    steps = [(*key, *step) for key, tree in trees for step in Tree(tree).pruning_path()]
    columns = ["forest_id", "tree_id", "step_nr", "alpha", "impurity", "n_leaves"]
    return pd.DataFrame(steps, columns=columns)


def prune_trees(nodes: pd.DataFrame, alpha: float) -> pd.DataFrame:
    remaining_nodes = [
        node
        for _, tree in nodes.groupby("tree_id")
        for node in Tree(tree).pruned(alpha)
    ]
    return pd.DataFrame(remaining_nodes)

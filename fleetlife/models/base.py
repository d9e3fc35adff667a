"""Shared regressor infrastructure: training data preparation and multi-fold fitting."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.models.binning import compute_exact_edges
from fleetlife.operators.frames import all_not_null, drop_incomplete_rows
from fleetlife.parallel import MAX_CONCURRENT_JOBS
from fleetlife.schema import get_reading_keys
from fleetlife.stages import Stage
from fleetlife.storage import materialize

# Rows per task scale with the square root of the total row count, within these bounds.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 1_000_000

NO_TRAINING_ROWS_MESSAGE = "no row has a label and every feature"

HeldOutFolds = Sequence[int | None]


@dataclass(frozen=True)
class TrainingSet:
    """Complete training rows, materialized once and reused across estimators, folds and refits.

    Partitioning and row order depend only on the data, so seeded fits are reproducible on any
    cluster.
    """

    rows: DataFrame
    n_rows: int
    n_tasks: int
    _edges: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, dataset: "Examples", features: Sequence[str]) -> "TrainingSet":
        """Materialize keys, ``features``, ``label``, ``fold`` if any, and a stable ``row_hash``."""
        if isinstance(dataset, TrainingSet):
            return dataset
        required_cols = [*features, "label"]
        keys = [name for name in get_reading_keys(dataset) if name in dataset.columns]
        output_cols = dict.fromkeys(
            [*keys, *required_cols, *({"fold"} & set(dataset.columns))]
        )
        row_hash = F.xxhash64(*(keys if "cycle" in keys else required_cols)).alias(
            "row_hash"
        )
        rows = drop_incomplete_rows(dataset, required_cols).select(
            *output_cols, row_hash
        )
        n_rows = rows.count()
        if n_rows == 0:
            raise ValueError(NO_TRAINING_ROWS_MESSAGE)
        n_tasks = math.ceil(
            max(math.sqrt(n_rows / MIN_ROWS_PER_TASK), n_rows / MAX_ROWS_PER_TASK)
        )
        sorted_df = rows.repartition(n_tasks, "row_hash").sortWithinPartitions(
            "row_hash"
        )
        return cls(materialize(sorted_df), n_rows, n_tasks)

    @property
    def fits_at_once(self) -> int:
        """Number of concurrent fits that saturates the cluster; at least two, to fill idle time."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(MAX_CONCURRENT_JOBS, max(2, math.ceil(2 * cores / self.n_tasks)))

    @cached_property
    def label_type(self) -> str:
        """The narrowest NumPy dtype (``u1``, ``u2`` or ``f8``) that can represent every label."""
        label = F.col("label").cast("double")
        is_unsigned_int = (label >= 0) & (label == F.rint(label))
        all_unsigned, max_label = self.rows.agg(
            F.bool_and(is_unsigned_int), F.max(label)
        ).first()
        if not all_unsigned or max_label >= 2**16:
            return "f8"
        return "u1" if max_label < 2**8 else "u2"

    def sample(
        self, features: Sequence[str], size: int, fold: int | None
    ) -> np.ndarray:
        """Return ``features`` for a deterministic sample of ``size`` rows, excluding ``fold``."""
        sample_df = (
            exclude_fold(self.rows, fold)
            .orderBy("row_hash")
            .limit(size)
            .select(*features)
        )
        table = sample_df.toArrow()
        if table.num_rows == 0:
            raise ValueError(f"outside fold {fold}, {NO_TRAINING_ROWS_MESSAGE}")
        return np.column_stack(table.columns).astype(float)

    def bin_edges(
        self, features: Sequence[str], n_bins: int, fold: int | None
    ) -> np.ndarray:
        """Return each feature's upper bin edges, excluding ``fold``.

        Edges are midpoints between adjacent values, padded with infinity. Low-cardinality features
        get one bin per value, and the rest get roughly equal-frequency bins. Both use exact counts
        over all rows, so the edges are the same on any cluster.
        """
        return self.edges_per_fold(features, n_bins, [fold])[0]

    def edges_per_fold(
        self, features: Sequence[str], n_bins: int, held_out: HeldOutFolds
    ) -> list[np.ndarray]:
        """Compute ``bin_edges`` for all ``held_out`` folds in shared passes and cache them."""
        if not 2 <= n_bins <= 256:
            raise ValueError("max_bins must be between 2 and 256")
        cache = self._edges.setdefault((tuple(features), n_bins), {})
        if missing_folds := [fold for fold in held_out if fold not in cache]:
            edges = compute_exact_edges(
                self.rows, self.n_rows, features, n_bins, missing_folds
            )
            cache.update(zip(missing_folds, edges, strict=True))
        for fold in held_out:
            if cache[fold] is None:
                raise ValueError(f"outside fold {fold}, {NO_TRAINING_ROWS_MESSAGE}")
        return [cache[fold] for fold in held_out]


# Training input: either a DataFrame or an already materialized TrainingSet.
Examples = DataFrame | TrainingSet


@dataclass(eq=False)
class Regressor(Stage, Estimator):
    """Base estimator that shares preprocessing and data passes across cross-validation folds."""

    features: Sequence[str]

    @abstractmethod
    def fit_folds(self, dataset: Examples, held_out: HeldOutFolds) -> list[Model]:
        """Fit one model per ``held_out`` entry, excluding that fold; None uses all rows."""

    def _fit(self, dataset: Examples) -> Model:
        return self.fit_folds(dataset, [None])[0]


def get_rows(dataset: Examples) -> DataFrame:
    """Return ``dataset`` as a DataFrame, unwrapping it if it is a ``TrainingSet``."""
    return dataset.rows if isinstance(dataset, TrainingSet) else dataset


def exclude_fold(df: DataFrame, fold: int | None) -> DataFrame:
    """Return the training split for ``fold``, or all rows if ``fold`` is None."""
    return df if fold is None else df.filter(F.col("fold") != fold)


def with_prediction(
    df: DataFrame, features: Sequence[str], prediction: Column
) -> DataFrame:
    """Add a ``prediction`` column that is null for rows with any null feature."""
    return df.withColumn("prediction", F.when(all_not_null(features), prediction))

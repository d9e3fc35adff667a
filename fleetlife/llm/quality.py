"""Document quality grading by ordinal regression on hashed text features."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import (
    BatchFunction,
    make_batched_udf,
    to_list_array,
    sanitized_text,
)
from fleetlife.llm.ordinal import SparseRows, fit_cumulative_link, find_kkt_violations
from fleetlife.llm.text_features import TextFeatureHasher
from fleetlife.stages import Stage

logger = logging.getLogger(__name__)

MODEL_SCHEMA = (
    "grades ARRAY<BIGINT>, thresholds ARRAY<DOUBLE>, columns ARRAY<BIGINT>, weights ARRAY<DOUBLE>,"
    " left_out BIGINT"
)


@dataclass(eq=False)
class QualityGrader(Stage, Estimator):
    """Learns an integer ``grade`` (higher is better) from ``ratings``, joined on ``doc_id``.

    All grades share one weight vector and are separated by ordered thresholds. A document may have
    several ratings; ratings with a null grade or no matching document are ignored.

    Training uses a bounded sample: at most ``max_examples`` ratings, sampled by a hash of their id,
    then truncated to about ``max_entries`` feature values in total, at roughly 40 bytes each.
    It runs until no zero-weight feature has an absolute gradient above ``l1``, and logs a warning
    if it stops early, for example because of ``max_steps``.
    """

    ratings: DataFrame
    max_examples: int = 10_000
    max_entries: int = 5_000_000
    hash_bits: int = 22
    l1: float = 1.0
    l2: float = 0.01
    max_steps: int | None = None

    def _fit(self, docs: DataFrame) -> "QualityModel":
        hasher = TextFeatureHasher(self.hash_bits)

        def extract_features(texts: pa.Array) -> pa.Array:
            columns, values = map(list, zip(*hasher.of_batch(texts), strict=True))
            fields = to_list_array(columns, np.int32), to_list_array(values, np.float32)
            return pa.StructArray.from_arrays(fields, ["columns", "values"])

        features_udf = make_batched_udf(
            lambda: extract_features, "STRUCT<columns ARRAY<INT>, values ARRAY<FLOAT>>"
        )
        sampled_ratings = (
            self.ratings.select("doc_id", F.col("grade").cast("bigint"))
            .dropna()
            .withColumn("draw", F.xxhash64("doc_id"))
            .orderBy("draw", "grade")
            .limit(self.max_examples)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_ratings), "doc_id")
            .select("draw", "grade", features_udf(sanitized_text()).alias("features"))
        )
        settings = {"l1": self.l1, "l2": self.l2, "max_steps": self.max_steps}
        fit_fn = partial(_fit_sample, max_entries=self.max_entries, **settings)
        ordered = examples.repartition(1).sortWithinPartitions("draw", "grade")
        fitted = (
            ordered.select("grade", "features.*")
            .mapInArrow(fit_fn, MODEL_SCHEMA)
            .collect()
        )
        *fields, n_violations = fitted[0] if fitted else ([], [], [], [], 0)
        if n_violations:
            logger.warning(
                "the grader did not converge: %d features still lack a weight",
                n_violations,
            )
        return QualityModel(*fields, self.hash_bits)


@dataclass(eq=False)
class QualityModel(Stage, Model):
    """Adds ``expected_grade``, ``tail_probability`` and ``kept``, using only the ``text`` column.

    ``tail_probability`` is the probability of a grade of at least ``min_grade``, which defaults to
    the highest grade seen in training. ``kept`` is true if that probability is at least
    ``min_probability``. Null texts are treated as empty. A model trained on a single grade predicts
    it for every text. A model trained on no ratings keeps every document and returns null in the
    other two columns.
    """

    grades: list[int]
    thresholds: list[float]
    columns: list[int]
    weights: list[float]
    hash_bits: int
    min_grade: int | None = None
    min_probability: float = 0.5

    def _transform(self, docs: DataFrame) -> DataFrame:
        if not self.grades:
            null_col = F.lit(None).cast("double")
            return docs.withColumns(
                {
                    "expected_grade": null_col,
                    "tail_probability": null_col,
                    "kept": F.lit(True),
                }
            )
        # Stage the raw score in an output column to avoid a column name collision.
        score = F.col("expected_grade")
        tail_probs = [
            F.lit(1.0),
            *(1 / (1 + F.exp(cutoff - score)) for cutoff in self.thresholds),
        ]
        increments = [high - low for low, high in pairwise([0, *self.grades])]
        min_grade = self.grades[-1] if self.min_grade is None else self.min_grade
        tail_prob = [*tail_probs, F.lit(0.0)][np.searchsorted(self.grades, min_grade)]
        return docs.withColumn("expected_grade", self._score()).withColumns(
            {
                "expected_grade": sum(
                    p * inc for p, inc in zip(tail_probs, increments, strict=True)
                ),
                "tail_probability": tail_prob,
                "kept": tail_prob >= self.min_probability,
            }
        )

    def _score(self) -> Column:
        hasher = TextFeatureHasher(self.hash_bits)
        columns = self.columns
        coefs = self.weights

        def make_scorer() -> BatchFunction:
            weights = np.zeros(2**hasher.hash_bits)
            weights[columns] = coefs
            return lambda texts: pa.array(
                [weights[idx] @ x for idx, x in hasher.of_batch(texts)]
            )

        return make_batched_udf(make_scorer, "DOUBLE")(sanitized_text())


def _fit_sample(
    batches: Iterator[pa.RecordBatch], max_entries: int, **settings: float | None
) -> Iterator[pa.RecordBatch]:
    sample, remaining_entries = [], max_entries
    for batch in batches:
        lengths = pc.list_value_length(batch["columns"]).to_numpy()
        if remaining_entries > 0:
            sample.append(
                batch.filter(np.cumsum(lengths) - lengths < remaining_entries)
            )
        remaining_entries -= int(lengths.sum())
    if not sample:
        return
    table = pa.Table.from_batches(sample)
    grades, levels = np.unique(table["grade"], return_inverse=True)
    encoded = pc.list_flatten(table["columns"]).combine_chunks().dictionary_encode()
    weights = np.zeros(len(encoded.dictionary))
    thresholds = np.zeros(0)
    n_violations = 0
    if len(grades) > 1:
        rows = SparseRows(
            pc.list_value_length(table["columns"]).to_numpy(),
            encoded.indices.to_numpy().astype(np.intp),
            pc.list_flatten(table["values"]).to_numpy(),
        )
        weights, thresholds = fit_cumulative_link(rows, levels, **settings)
        n_violations = len(
            find_kkt_violations(rows, levels, weights, thresholds, settings["l1"])
        )
    columns = encoded.dictionary.to_numpy().astype(np.int64)
    fields = grades, thresholds, columns[weights != 0], weights[weights != 0]
    names = ["grades", "thresholds", "columns", "weights", "left_out"]
    list_arrays = [to_list_array([field], field.dtype.type) for field in fields]
    yield pa.record_batch([*list_arrays, pa.array([n_violations])], names)

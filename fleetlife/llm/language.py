"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014): the number
of distinct byte n-grams, up to a maximum length, that two texts share, normalised so that
self-similarity is 1. The Nystroem approximation (Williams and Seeger, 2001) expands the solution
over a few landmark texts, so fitting needs only fixed-size aggregates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.batches import (
    to_utf8_bytes,
    make_batched_udf,
    sanitized_text,
    with_struct_fields,
)
from fleetlife.stages import Stage
from fleetlife.storage import write_scratch_table

UNDETERMINED_LANGUAGE = "und"

# Number of texts per matrix product, and chunk size in bytes for hashing a text's n-grams.
MATRIX_ROWS = 32
CHUNK_BYTES = 2**18

# The driver collects this many partial sums, regardless of the number of examples.
NUM_FIT_TASKS = 16


@dataclass(eq=False)
class LanguageIdentifier(Stage, Estimator):
    """One-vs-rest estimator that learns to predict ``lang`` from ``text``.

    Rows with a null language or no letters are ignored. From the rest, about
    ``examples_per_language`` rows per language are sampled by a hash of ``doc_id``, and the
    ``landmarks`` are sampled from those, split evenly across languages. Each task holds
    ``4 * landmarks * 2**hash_bits`` bytes during fitting.
    """

    longest_ngram: int = 4
    hash_bits: int = 15
    landmarks: int = 256
    examples_per_language: int = 5_000
    ridge: float = 0.01

    def _fit(self, docs: DataFrame) -> "LanguageModel":
        hasher = NgramHasher(self.longest_ngram, self.hash_bits)
        labelled = docs.select("doc_id", "lang", "text").filter(
            F.col("lang").isNotNull()
        )
        counts = dict(labelled.groupBy("lang").count().take(self.landmarks + 1))
        if len(counts) > self.landmarks:
            raise ValueError(
                f"there are more languages than the {self.landmarks} landmarks"
            )
        examples = write_scratch_table(self._sample(labelled, counts))
        landmark_rows = _sample_landmarks(
            examples, self.landmarks // max(len(counts), 1), hasher
        )
        languages = sorted({row["lang"] for row in landmark_rows})
        if not languages:
            return LanguageModel([], [], self.longest_ngram, self.hash_bits)

        packed = np.stack(
            [np.frombuffer(row["ngrams"], np.uint8) for row in landmark_rows]
        )
        normal_equations = _compute_normal_equations(
            examples, packed, languages, hasher
        )
        gram, moments = np.hsplit(normal_equations, [len(packed)])
        basis = _unpack_features(packed)
        dual_coef = np.linalg.lstsq(
            gram + self.ridge * (basis @ basis.T), moments, rcond=1e-10
        )[0]
        # Quantise the weights so that their sums are exact and scores do not depend on batching.
        weights = np.round(dual_coef.T @ basis * 2**32) / 2**32
        return LanguageModel(
            languages, weights.tolist(), self.longest_ngram, self.hash_bits
        )

    def _sample(self, labelled: DataFrame, counts: dict[str, int]) -> DataFrame:
        entries = (F.lit(entry) for pair in counts.items() for entry in pair)
        lang_count = F.create_map(*entries).cast("MAP<STRING, BIGINT>")[F.col("lang")]
        is_sampled = (
            F.pmod(F.xxhash64("doc_id"), lang_count) < self.examples_per_language
        )
        return labelled.filter(is_sampled & _has_letter()).select(
            "lang", sanitized_text().alias("text")
        )


@dataclass(eq=False)
class LanguageModel(Stage, Model):
    """Adds ``lang_pred`` and its ``score``, using only the ``text`` column.

    The score is the top regression output as a fraction of the sum of positive outputs. Texts that
    are null or have no letters get ``und`` and 0, as do all texts if the training set was empty.

    Each row of ``weights`` is a language's dual coefficients times the landmarks' n-gram vectors,
    so a single matrix product replaces computing a text's kernel values and then combining them.
    """

    languages: list[str]
    weights: list[list[float]]
    longest_ngram: int
    hash_bits: int

    def _transform(self, docs: DataFrame) -> DataFrame:
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED_LANGUAGE), "score": F.lit(0.0)}
            )
        hasher = NgramHasher(self.longest_ngram, self.hash_bits)
        labels = np.array(self.languages, object)
        weights = np.array(self.weights)

        def predict(texts: pa.Array) -> pa.Array:
            # Kernel normalisation scales all outputs of a text equally, so it can be skipped.
            outputs = hasher.presence(texts, np.float64) @ weights.T
            positive = np.maximum(outputs, 0)
            scores = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-300)
            has_text = pc.binary_length(texts).to_numpy() > 0
            preds = np.where(
                has_text, labels[outputs.argmax(axis=1)], UNDETERMINED_LANGUAGE
            )
            return pa.StructArray.from_arrays(
                [preds, scores * has_text], ["lang_pred", "score"]
            )

        predict_udf = make_batched_udf(
            lambda: predict, "STRUCT<lang_pred STRING, score DOUBLE>", MATRIX_ROWS
        )
        return with_struct_fields(
            docs, predict_udf(F.when(_has_letter(), sanitized_text()).otherwise(""))
        )


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the byte n-grams of lower-cased texts, for n from 1 to ``longest``."""

    longest: int
    hash_bits: int

    def presence(self, texts: pa.Array, dtype: type = np.float32) -> np.ndarray:
        """Return a binary matrix with one row per text, marking the hashed n-grams it contains."""
        features = np.zeros((len(texts), 2**self.hash_bits), dtype)
        for row, text in zip(
            features, to_utf8_bytes(pc.utf8_lower(texts)), strict=True
        ):
            padded = np.frombuffer(b" %b " % text, np.uint8)
            for start in range(0, len(padded), CHUNK_BYTES):
                chunk = padded[start : start + CHUNK_BYTES + self.longest - 1].astype(
                    np.uint64
                )
                hashes = np.ones_like(chunk)
                for offset in range(min(self.longest, len(chunk))):
                    hashes = (
                        hashes[: len(chunk) - offset] + chunk[offset:]
                    ) * 0x9E3779B97F4A7C15
                    row[(hashes >> (64 - self.hash_bits)).view(np.int64)] = 1
        return features


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalise(presence: np.ndarray) -> np.ndarray:
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence


def _unpack_features(packed: np.ndarray) -> np.ndarray:
    return _normalise(np.unpackbits(packed, axis=1).astype(np.float32))


def _sample_landmarks(
    examples: DataFrame, per_language: int, hasher: NgramHasher
) -> list:
    """Sample up to ``per_language`` distinct texts per ``lang``, with bit-packed ``ngrams``."""

    def pack_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.packbits(row > 0).tobytes() for row in hasher.presence(texts)]
        )

    hashed = examples.withColumn("draw", F.xxhash64("text"))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = hashed.select("lang", "draw").distinct().withColumn("place", row_number)
    sampled_keys = F.broadcast(ranked.filter(F.col("place") <= per_language))
    landmarks = hashed.join(sampled_keys, ["lang", "draw"], "semi").dropDuplicates(
        ["lang", "draw"]
    )
    ngrams = make_batched_udf(lambda: pack_ngrams, "BINARY", MATRIX_ROWS)(F.col("text"))
    return sorted(landmarks.select("lang", "draw", ngrams.alias("ngrams")).collect())


def _compute_normal_equations(
    examples: DataFrame,
    packed_landmarks: np.ndarray,
    languages: list[str],
    hasher: NgramHasher,
) -> np.ndarray:
    """Compute ``K'[K Y]`` for the example-landmark kernel matrix ``K`` and one-hot labels ``Y``."""
    shape = len(packed_landmarks), len(packed_landmarks) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _unpack_features(packed_landmarks)
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), 4 * MATRIX_ROWS):
                chunk = batch.slice(start, 4 * MATRIX_ROWS)
                kernel = (_normalise(hasher.presence(chunk["text"])) @ basis.T).astype(
                    np.float64
                )
                targets = np.array(chunk["lang"].to_pylist())[:, None] == np.array(
                    languages
                )
                sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        examples.repartition(NUM_FIT_TASKS)
        .mapInArrow(sum_partition, "sums BINARY")
        .collect()
    )
    return sum(np.frombuffer(row["sums"]) for row in partial_sums).reshape(shape)

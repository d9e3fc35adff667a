"""Embedding deduplication: filter pairs by binary code, then verify by exact cosine similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import to_list_array
from fleetlife.llm.binary_codes import Quantiser, l2_normalise_rows
from fleetlife.llm.components import DisjointSets, connected_components
from fleetlife.llm.joins import skew_join
from fleetlife.llm.sphere_cells import NO_CORE, Cells, Cores
from fleetlife.operators.frames import union_all
from fleetlife.storage import write_scratch_table

# Sample size for detecting dense clusters of near duplicates. Affects performance, not results.
CLUSTER_SAMPLE_SIZE = 4096

# Vector components processed per chunk, and the tolerance for float32 rounding error.
MAX_CHUNK_VALUES = 2**20
ROUNDING_TOLERANCE = 1e-4

TILE_KEYS = ("table", "cell", "first_block", "second_block")
LINKS_SCHEMA = "id BIGINT, links BIGINT, other BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """The ``min_cosine`` threshold for linking vectors, and settings that trade cost for recall.

    Vectors are bucketed into cells of about ``cell_size``, using enough hash tables that a pair at
    exactly ``min_cosine`` collides with probability ``target_recall``; closer pairs collide more
    often. A pair is verified exactly unless its estimate is more than ``confidence`` standard
    errors below the threshold. A task compares two blocks of about ``block_size`` vectors at a
    time, regardless of cell size.
    """

    min_cosine: float = 0.9
    target_recall: float = 0.999
    confidence: float = 5.0
    cell_size: int = 1024
    block_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.target_recall < 1):
            raise ValueError("min_cosine and target_recall must lie between 0 and 1")


DEFAULT_CONFIG = SimilarityConfig()


def group_by_embedding(
    vectors: DataFrame, config: SimilarityConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    ``n_links`` counts the other rows whose ``embedding`` was found to have a cosine similarity of
    at least ``config.min_cosine``, in double precision; pairs below it are never linked. A
    component is identified by its smallest ``vec_id``, which is the row kept. Vectors that are
    null, empty, zero or contain a null or non-finite value are never linked, and neither are two
    vectors of different dimensions.

    Exact duplicates are merged first. Tasks emit counts and spanning edges rather than all pairs.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = F.coalesce(
        is_finite & F.exists(embedding, lambda value: value != 0), F.lit(False)
    )
    digest = F.struct(F.xxhash64(embedding), F.xxhash64(F.size(embedding), embedding))
    hashed_vectors = write_scratch_table(
        vectors.select(F.col("vec_id").cast("bigint"), embedding)
        .dropna(subset="vec_id")
        .dropDuplicates(["vec_id"])
        .withColumn("digest", F.when(is_valid, digest))
    )
    valid_vectors = hashed_vectors.dropna(subset="digest")
    distinct_vectors = write_scratch_table(
        valid_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("occurrences"),
            F.first(embedding).alias("embedding"),
        )
    )
    links = write_scratch_table(_find_links(distinct_vectors, config))
    components = write_scratch_table(
        distinct_vectors.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(links), "id", "left")
        .select(
            "digest",
            "occurrences",
            F.zeroifnull("links").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    labelled = skew_join(valid_vectors, components, ["digest"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid = hashed_vectors.filter(F.col("digest").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return labelled.union(invalid).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _find_links(distinct_vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return rows of ``id``, a partial ``links`` count and an ``other`` id in its component."""
    duplicate_links = distinct_vectors.filter(F.col("occurrences") > 1).select(
        "id", (F.col("occurrences") - 1).alias("links"), F.col("id").alias("other")
    )
    link_dfs = [duplicate_links]
    dimension_counts = (
        distinct_vectors.groupBy(F.size("embedding")).count().filter(F.col("count") > 1)
    )
    for dimension, count in dimension_counts.collect():
        vectors = distinct_vectors.filter(F.size("embedding") == dimension).drop(
            "digest"
        )
        index = VectorIndex.fit(vectors, dimension, count, config)
        encoded = write_scratch_table(index.encode(vectors))
        link_dfs += [index.search(encoded), _build_core_links(encoded)]
    return union_all(link_dfs)


@dataclass(frozen=True)
class VectorIndex:
    """The state that tasks need to bucket and compare vectors of the same dimension."""

    rule: SimilarityConfig
    quantiser: Quantiser
    cells: Cells
    cores: Cores

    @classmethod
    def fit(
        cls, vectors: DataFrame, dimension: int, count: int, config: SimilarityConfig
    ) -> "VectorIndex":
        rng = np.random.default_rng(config.seed)
        sample_df = vectors.filter(
            F.pmod(F.xxhash64("id"), F.lit(count)) < min(CLUSTER_SAMPLE_SIZE, count / 4)
        )
        sample = _units(
            sample_df.select("id", "embedding").toArrow().sort_by("id"), dimension
        )
        target_cells = math.ceil(count / config.cell_size)
        cells = Cells.draw(
            target_cells, dimension, config.min_cosine, config.target_recall, rng
        )
        return cls(
            config,
            Quantiser.draw(dimension, rng),
            cells,
            Cores.find(sample, config.min_cosine),
        )

    @property
    def dimension(self) -> int:
        return len(self.quantiser.rotation)

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add the binary ``code``, correction ``factor``, ``cells`` and ``core`` columns."""
        chunk_size = max(MAX_CHUNK_VALUES // self.dimension, 1)

        def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                b.slice(start, chunk_size)
                for b in batches
                for start in range(0, len(b), chunk_size)
            ):
                unit_vectors = _units(chunk, self.dimension)
                codes, factors = self.quantiser.encode(unit_vectors)
                new_columns = {
                    "code": [code.tobytes() for code in codes],
                    "factor": factors,
                    "cells": to_list_array(
                        list(self.cells.locate(unit_vectors)), np.int64
                    ),
                    "core": self.cores.locate(unit_vectors),
                }
                yield pa.record_batch(
                    {name: chunk[name] for name in chunk.column_names} | new_columns
                )

        new_columns_ddl = "code BINARY, factor FLOAT, cells ARRAY<BIGINT>, core BIGINT"
        return vectors.mapInArrow(
            add_columns, f"{vectors.schema.toDDL()}, {new_columns_ddl}"
        )

    def search(self, encoded: DataFrame) -> DataFrame:
        """Return a link count and a connected id for each linked ``id`` in each pair of blocks."""
        tiles = _assign_tiles(encoded, self.rule.block_size).groupBy(*TILE_KEYS)
        return tiles.applyInArrow(lambda tile: self._compare(tile), LINKS_SCHEMA)

    def _compare(self, tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        weights = tile["occurrences"].to_numpy()
        unit_vectors = _units(tile, self.dimension)
        link_counts = np.zeros(len(ids), np.int64)
        union_find = DisjointSets(len(ids))
        pairs = self._screen(tile, unit_vectors)
        num_chunks = 1 + pairs.size * self.dimension // MAX_CHUNK_VALUES
        for chunk in np.array_split(pairs, num_chunks, axis=1):
            left, right = _deduplicate_pairs(tile, *chunk)
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= self.rule.min_cosine
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
            union_find.merge(left, right)
        return pa.table(
            {"id": ids, "links": link_counts, "other": ids[union_find.roots()]}
        ).filter(link_counts > 0)

    def _screen(self, tile: pa.Table, unit_vectors: np.ndarray) -> np.ndarray:
        """Return row pairs, one row per block, whose upper confidence bound meets the threshold."""
        first, second = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in TILE_KEYS[2:]
        )
        codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
            len(tile), -1
        )
        factors = tile["factor"].to_numpy()[first]
        estimates = self.quantiser.estimate(codes[first], factors, unit_vectors[second])
        std_errors = self.quantiser.standard_errors(factors, self.rule.min_cosine)
        thresholds = (
            self.rule.min_cosine
            - self.rule.confidence * std_errors
            - ROUNDING_TOLERANCE
        )
        rows, columns = np.divmod(
            np.flatnonzero(estimates >= thresholds[:, None]), len(second)
        )
        pairs = np.stack([first[rows], second[columns]])
        return pairs[:, rows < columns] if np.array_equal(first, second) else pairs


def _units(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return l2_normalise_rows(
        pc.list_flatten(rows["embedding"]).to_numpy().reshape(-1, dimension)
    )


def _deduplicate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs counted elsewhere: those that share a core or collide in an earlier table."""
    cores = tile["core"].to_numpy()
    earlier_cells = (
        pc.list_flatten(tile["earlier_cells"]).to_numpy().reshape(len(tile), -1)
    )
    in_same_core = (cores[left] == cores[right]) & (cores[left] != NO_CORE)
    keep_mask = ~in_same_core & (earlier_cells[left] != earlier_cells[right]).all(
        axis=1
    )
    return left[keep_mask], right[keep_mask]


def _build_core_links(encoded: DataFrame) -> DataFrame:
    core_vectors = encoded.filter(F.col("core") != NO_CORE)
    core_stats = core_vectors.groupBy("core").agg(
        F.sum("occurrences").alias("members"), F.min("id").alias("other")
    )
    link_count = F.col("members") - F.col("occurrences")
    return core_vectors.join(F.broadcast(core_stats), "core").select(
        "id", link_count.alias("links"), "other"
    )


def _assign_tiles(encoded: DataFrame, block_size: int) -> DataFrame:
    """Split each cell into blocks and replicate each vector to every block pair that needs it.

    A cell's largest core gets dedicated blocks, which need not be compared with each other.
    """
    core = F.col("core")
    main_core = F.col("main_core")
    exploded = encoded.select("*", F.posexplode("cells").alias("table", "cell"))
    core_size = F.when(core != NO_CORE, F.col("count"))
    cell_sizes = write_scratch_table(
        exploded.groupBy("table", "cell", core)
        .count()
        .groupBy("table", "cell")
        .agg(
            F.sum("count").alias("occurrences"),
            F.max_by(core, core_size).alias("main_core"),
            F.zeroifnull(F.max(core_size)).alias("in_main_core"),
        )
    )
    regular_blocks = F.ceil((F.col("occurrences") - F.col("in_main_core")) / block_size)
    core_blocks = F.ceil(F.col("in_main_core") / block_size)
    id_hash = F.xxhash64("id")
    block = F.when(core == main_core, regular_blocks + F.pmod(id_hash, core_blocks))
    num_partners = F.when(core == main_core, regular_blocks).otherwise(
        regular_blocks + core_blocks
    )
    return (
        skew_join(
            exploded.withColumnRenamed("occurrences", "copies"),
            cell_sizes,
            ["table", "cell"],
        )
        .filter(regular_blocks > 0)
        .withColumn("block", block.otherwise(F.pmod(id_hash, regular_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            *("id", "embedding", "code", "factor", "core", "table", "cell", "block"),
            F.slice("cells", 1, F.col("table")).alias("earlier_cells"),
            F.col("copies").alias("occurrences"),
            F.least("block", "partner").alias("first_block"),
            F.greatest("block", "partner").alias("second_block"),
        )
    )

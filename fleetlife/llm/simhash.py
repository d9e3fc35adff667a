"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees."""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import (
    to_utf8_bytes,
    make_batched_udf,
    split_into_chunks,
    sanitized_text,
)
from fleetlife.llm.components import DisjointSets, connected_components
from fleetlife.llm.joins import drop_documents, skew_join
from fleetlife.llm.vantage_tree import HALF_MASKS, ShardTree, find_close_pairs
from fleetlife.storage import write_scratch_table

HASH_SEED = 42
WHITE_SPACE = regex.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 2**18

# Upper bounds on the planned shard size, as a fingerprint count and as a fraction of the total.
SHARD_SIZE = 1_000_000
MAX_SHARD_SHARE = 1 / 6

# Shard boundaries are fitted on a sample, which affects load balance but never the result.
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 2**20


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` (64-bit BIGINT) and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and a connected component's id is its smallest ``doc_id``. The search is
    exact, so no link is missed. Texts with no words have fingerprint 0 and are linked as usual.

    Fingerprints are deduplicated first, then partitioned into overlapping shards of about
    ``shard_size``. Each shard emits at most one edge per member rather than all matching pairs.
    """
    return _group_with_row_counts(docs, shingle_words, max_distance, shard_size).drop(
        "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each ``group_by_simhash`` component.

    If several rows share that id, one with the smallest text is kept. Rows with a null id are
    always kept.
    """
    groups = _group_with_row_counts(docs, shingle_words, max_distance, SHARD_SIZE)
    is_first = F.col("doc_id") == F.col("component_id")
    is_repeated = F.col("n_rows") > 1
    duplicates = write_scratch_table(
        groups.filter(~is_first | is_repeated).drop("fingerprint")
    )
    unique_docs = drop_documents(docs, duplicates)
    repeated_ids = duplicates.filter(is_first)
    if repeated_ids.isEmpty():
        return unique_docs
    min_text_row = F.min_by(F.struct("*"), sanitized_text()).alias("row")
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "semi"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(min_text_row).select("row.*")
    )


def _group_with_row_counts(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the result of ``group_by_simhash`` plus ``n_rows``, the row count per ``doc_id``."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    simhash = make_batched_udf(lambda: hash_texts, "BIGINT")(sanitized_text()).alias(
        "fingerprint"
    )
    doc_fingerprints = write_scratch_table(
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("bigint"), simhash)
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows"))
    )
    fingerprints = write_scratch_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("occurrences")
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_distance, shard_size)
    )
    component_lookup = write_scratch_table(
        fingerprints.join(components, "id", "left").select(
            "fingerprint",
            "occurrences",
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return skew_join(doc_fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "n_rows"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bitwise majority of the shingles' XXH64 hashes, counting repeats."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (``id``, ``other``) with the same connected components as all close pairs.

    ``fingerprints`` is a materialised table with one ``id`` per distinct ``fingerprint``.
    """
    trees = _fit_shard_trees(fingerprints, max_distance, shard_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, tree in enumerate(trees):
                shards, positions = zip(
                    *tree.route(_to_uint64(batch["fingerprint"])), strict=True
                )
                rows = batch.take(np.concatenate(positions))
                rows = rows.append_column("half", pa.repeat(half, len(rows)))
                shard_ids = np.repeat(shards, list(map(len, positions)))
                yield rows.append_column("shard", pa.array(shard_ids))

    def find_edges(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        points = _to_uint64(shard["fingerprint"])
        union_find = DisjointSets(len(shard))
        for left, right in find_close_pairs(
            points, shard["half"][0].as_py(), max_distance
        ):
            union_find.merge(left, right)
        root_ids = ids[union_find.roots()]
        return pa.table({"id": ids, "other": root_ids}).filter(ids != root_ids)

    routed = fingerprints.select("id", "fingerprint").mapInArrow(
        route_to_shards, "id BIGINT, fingerprint BIGINT, half BIGINT, shard BIGINT"
    )
    # Shards are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    n_partitions = sum(len(tree.branches) + 1 for tree in trees)
    by_shard = routed.repartition(n_partitions, "half", "shard").groupBy(
        "half", "shard"
    )
    return by_shard.applyInArrow(find_edges, "id BIGINT, other BIGINT")


def _fit_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> list[ShardTree]:
    count = max(fingerprints.count(), 1)
    fraction = min(shard_size / count, MAX_SHARD_SHARE)
    step = math.ceil(count / min(SAMPLE_PER_SHARD / fraction, MAX_SAMPLE))
    sampled = fingerprints.select("fingerprint").filter(
        F.pmod(F.xxhash64("fingerprint"), step) == 0
    )
    sample = np.sort(_to_uint64(sampled.toArrow()["fingerprint"]))
    return [
        ShardTree.fit(sample, half, max_distance, fraction)
        for half in range(len(HALF_MASKS))
    ]


def _iter_shingles(text: bytes, length: int) -> Iterator[Iterator[bytes]]:
    """Yield ASCII-lower-cased shingles of ``length`` words, one iterator per chunk of text.

    A text with some words, but fewer than ``length``, yields them all as a single shingle.
    """
    overlap, has_shingle = [], False
    for chunk in split_into_chunks(text, WHITE_SPACE, PIECE_BYTES):
        words = overlap + chunk.lower().split()
        has_shingle |= len(words) >= length
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(length)), strict=False)
        )
        overlap = words[max(len(words) - length + 1, 0) :]
    if overlap and not has_shingle:
        yield iter([b" ".join(overlap)])


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)

"""Line-level deduplication: remove boilerplate lines that appear on many different sites."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import with_struct_fields
from fleetlife.llm.joins import apply_edits, skew_join, text_hash
from fleetlife.storage import write_scratch_table

# HyperLogLog sketches with 2**10 registers have a standard error of about 3%. Estimates within 25%
# of the threshold (over seven standard errors) are replaced by exact counts.
SKETCH_BITS = 10
UNCERTAIN_SHARE = 0.25

# At 16 bytes per line, this keeps the broadcast boilerplate lookup within 64 MB.
MAX_BROADCAST_LINES = 4_000_000

BLANKS = " \t\r\x0b\x0c\u00a0"


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove lines found on ``min_sites`` or more sites from ``text`` and add ``lines_removed``.

    Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash. Blank lines
    are always kept, as are lines that are frequent on only a few sites. All null sites count as one
    site. A null text stays null, a text containing only boilerplate becomes empty, and rows with a
    null ``doc_id`` are neither counted nor changed. Rows that share an id are edited independently.

    With ``keep_first``, the document with the smallest ``doc_id`` keeps its copies of a line, so
    that a text mirrored on many sites is not removed from all of them.

    Up to ``MAX_BROADCAST_LINES`` distinct boilerplate lines are broadcast, which avoids shuffling
    the texts. Above that, the texts are shuffled once to join them to the line numbers to remove.
    """
    lines = write_scratch_table(hash_lines(docs, site))
    line_stats = flag_boilerplate_lines(lines, min_sites)
    boilerplate = line_stats.filter("is_boilerplate")
    if boilerplate.count() <= MAX_BROADCAST_LINES:
        # Stage the line numbers in an output column to avoid a column name collision.
        marked = docs.withColumn(
            "lines_removed", _boilerplate_line_nrs(boilerplate, keep_first)
        )
        return with_struct_fields(marked, _remove_lines(F.col("lines_removed")))

    should_remove = F.col("is_boilerplate")
    if keep_first:
        should_remove &= F.col("doc_id") != F.col("first_doc_id")
    removals = (
        skew_join(lines, line_stats, ["line_hash"])
        .filter(should_remove)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_nr"))
    )
    return apply_edits(docs, removals, _remove_lines)


def hash_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return each non-blank line's ``doc_id``, 0-based ``line_nr``, and text/site/line hashes."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    hashed = docs_with_id.select(
        "doc_id", "text", text_hash(), F.xxhash64(site).alias("site_hash")
    )
    lines = F.posexplode(_line_hashes()).alias("line_nr", "line_hash")
    return hashed.select("doc_id", "text_hash", "site_hash", lines).dropna(
        subset="line_hash"
    )


def flag_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Compute ``is_boilerplate`` for each line hash that occurs at least ``min_sites`` times.

    ``lines`` is the materialised output of ``hash_lines``. Each task pre-aggregates a line's sites
    into one HyperLogLog sketch before the shuffle. ``sites`` is exact near the threshold and
    approximate elsewhere.
    """
    estimates = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", SKETCH_BITS)).alias(
            "estimate"
        ),
        F.count("*").alias("occurrences"),
        F.min("doc_id").alias("first_doc_id"),
    )
    frequent = write_scratch_table(estimates.filter(F.col("occurrences") >= min_sites))
    near_threshold = F.abs(F.col("estimate") - min_sites) <= max(
        UNCERTAIN_SHARE * min_sites, 1
    )
    exact_counts = (
        skew_join(lines, frequent, ["line_hash"])
        .filter(near_threshold)
        .groupBy("line_hash")
        .agg(F.count_distinct("site_hash").alias("exact"))
    )
    site_count = F.coalesce("exact", "estimate")
    flagged = frequent.join(exact_counts, "line_hash", "left").withColumns(
        {"sites": site_count, "is_boilerplate": site_count >= min_sites}
    )
    return write_scratch_table(flagged.drop("exact", "estimate"))


def _line_hashes() -> Column:
    """Return the hash of each trimmed line of ``text``, with null for blank lines."""
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS))
    )
    return F.transform(trimmed_lines, lambda line: F.when(line != "", F.xxhash64(line)))


def _boilerplate_line_nrs(boilerplate: DataFrame, keep_first: bool) -> Column:
    """Return the line numbers to remove as ``boilerplate`` from each row, or null if none."""
    lookup = boilerplate.select("line_hash", F.xxhash64("first_doc_id")).toArrow()
    sorted_lookup = [
        column.to_numpy() for column in lookup.sort_by("line_hash").columns
    ]
    broadcast_lookup = boilerplate.sparkSession.sparkContext.broadcast(sorted_lookup)

    def find_line_nrs(line_hashes: pa.Array, id_hashes: pa.Array) -> pa.Array:
        boilerplate_hashes, first_id_hashes = broadcast_lookup.value
        hashes = line_hashes.flatten()
        rows = pc.list_parent_indices(line_hashes).to_numpy()
        valid_idx = np.flatnonzero(hashes.is_valid())
        values = hashes.drop_null().to_numpy()
        positions = np.searchsorted(boilerplate_hashes, values)
        drop = positions < len(boilerplate_hashes)
        drop[drop] = boilerplate_hashes[positions[drop]] == values[drop]
        if keep_first:
            drop[drop] = (
                first_id_hashes[positions[drop]]
                != id_hashes.to_numpy()[rows[valid_idx[drop]]]
            )
        drop_idx = valid_idx[drop]
        row_starts = np.searchsorted(rows, np.arange(len(line_hashes) + 1))
        offsets = np.searchsorted(drop_idx, row_starts).astype(np.int32)
        line_nrs = (drop_idx - row_starts[rows[drop_idx]]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, line_nrs, mask=pa.array(np.diff(offsets) == 0)
        )

    line_hashes = F.when(F.col("doc_id").isNotNull(), _line_hashes())
    return F.arrow_udf(find_line_nrs, "ARRAY<INT>").asNondeterministic()(
        line_hashes, F.xxhash64("doc_id")
    )


def _remove_lines(line_nrs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_nrs = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nrs
        )
        return F.array_join(
            F.transform(remaining_nrs, lambda line_nr: lines[line_nr]), "\n"
        )

    # Wrap the lines in a one-element array so the text is split once rather than once per line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    return F.struct(
        F.when(line_nrs.isNull(), F.col("text")).otherwise(cleaned_text).alias("text"),
        F.zeroifnull(F.array_size(line_nrs)).cast("bigint").alias("lines_removed"),
    )

"""Skew-aware joins for corpora, where a single text, line or vector can dominate the table."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import with_struct_fields
from fleetlife.storage import write_scratch_table

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 100_000

# Keys with this many rows or fewer cannot skew a shuffle, however small the table is.
MIN_HOT_ROWS = 100

MAX_BROADCAST_IDS = 2_000_000


def skew_join(
    facts: DataFrame, key_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two materialised tables, using a broadcast join for hot keys.

    ``key_counts`` has one row per join key, with its ``occurrences``. Fact rows with a hot key are
    never shuffled. ``key_counts`` may omit rare keys but must include the frequent ones, so apply
    filters to the result rather than the input.
    """
    keys = list(keys)
    total_rows = key_counts.select(F.sum("occurrences")).scalar()
    hot_threshold = F.greatest(total_rows / MAX_HOT_KEYS, F.lit(MIN_HOT_ROWS))
    hot_keys = key_counts.filter(F.col("occurrences") > hot_threshold)
    cold_facts = facts.join(F.broadcast(hot_keys.select(*keys)), keys, "anti")
    return facts.join(F.broadcast(hot_keys), keys).unionByName(
        cold_facts.join(key_counts, keys)
    )


def text_hash() -> Column:
    """Hash ``text`` so that different texts sharing a ``doc_id`` each join to their own edit."""
    return F.xxhash64("text").alias("text_hash")


def apply_edits(
    docs: DataFrame, edits: DataFrame, apply: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``edits`` to ``docs`` and add the struct fields of ``apply(edit)`` as columns.

    ``edits`` has one row per join key (``doc_id``, or ``doc_id`` and ``text_hash``), with the edit
    in its last column. The edit is null for unmatched documents.
    """
    key_exprs = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    aliases = {name: f"{name}_{uuid.uuid4().hex}" for name in edits.columns}
    *join_keys, edit_col = edits.columns
    conditions = [key_exprs[name] == F.col(aliases[name]) for name in join_keys]
    joined = docs.join(edits.withColumnsRenamed(aliases), conditions, "left")
    return with_struct_fields(joined, apply(F.col(aliases[edit_col]))).drop(
        *aliases.values()
    )


def drop_documents(docs: DataFrame, docs_to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``docs_to_drop``.

    The texts are shuffled only if there are more than ``MAX_BROADCAST_IDS`` ids to drop.
    """
    ids = write_scratch_table(docs_to_drop.select("doc_id"))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "anti")

"""Connected components of a graph of duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.joins import lookup_join
from fleetlife.storage import write_scratch_table

# The graph is contracted until it has at most this many edges, then solved in a single task.
MAX_TASK_LINKS = 500_000


class DisjointSets:
    """Vectorised union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the root (smallest member) of each node's set. Defaults to all nodes."""
        current = self._parent[nodes]
        while not np.array_equal(parents := self._parent[current], current):
            self._parent[nodes] = current = parents
        return current

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            right, left = self.roots(right), self.roots(left)
            is_disjoint = left != right
            left, right = (
                np.minimum(left, right)[is_disjoint],
                np.maximum(left, right)[is_disjoint],
            )
            np.minimum.at(self._parent, right, left)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` linked to another with the smallest reachable id, as ``component_id``.

    ``links`` has BIGINT columns ``id`` and ``other``. Edges are undirected and may be duplicated.
    """
    return _contract_components(_materialize_edges(links), pass_nr=0)


def _materialize_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("id", "other").alias("id"), F.greatest("id", "other").alias(
        "other"
    )
    return write_scratch_table(
        links.filter(F.col("id") != F.col("other")).select(*endpoints).distinct()
    )


def _contract_components(links: DataFrame, pass_nr: int) -> DataFrame:
    """Merge each node into a random neighbour and recurse on the result (Lacki et al., 2018).

    Each pass removes a constant fraction of the nodes, even in a long chain.
    """
    if links.count() <= MAX_TASK_LINKS:
        return links.coalesce(1).mapInArrow(
            _find_local_components, "id BIGINT, component_id BIGINT"
        )

    def priority(column: str) -> Column:
        return F.xxhash64(column, F.lit(pass_nr))

    edge_label = F.when(priority("id") <= priority("other"), F.col("id")).otherwise(
        F.col("other")
    )
    candidates = links.select(
        F.explode(F.array("id", "other")).alias("id"), edge_label.alias("label")
    )
    best_label = F.min_by("label", priority("label")).alias("label")
    node_labels = write_scratch_table(candidates.groupBy("id").agg(best_label))
    contracted = _materialize_edges(
        _relabel(_relabel(links, "id", node_labels), "other", node_labels)
    )
    components = write_scratch_table(_contract_components(contracted, pass_nr + 1))
    labelled = write_scratch_table(_relabel(node_labels, "label", components))
    min_ids = write_scratch_table(
        labelled.groupBy("label").agg(F.min("id").alias("smallest"))
    )
    return _relabel(labelled, "label", min_ids).toDF("id", "component_id")


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "new"), [column], "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(*df.columns)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["id"], batch["other"]]) for batch in batches]
    if edges:
        ids, node_idx = np.unique(np.hstack(edges), return_inverse=True)
        union_find = DisjointSets(len(ids))
        union_find.merge(*node_idx.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[union_find.roots()]})

"""A merge-on-read Parquet table that supports upserts."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators.frames import get_latest_per_key, union_all
from fleetlife.storage import find_last_path


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key: the one with the highest ``precedence`` values.

    The first write becomes the ``base`` and later writes are appended to ``changes``; reads resolve
    the latest version of each key. An upsert's cost therefore depends only on its own rows, and it
    is idempotent, even when retried after a partial failure. Keys must not be null, and concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def is_loaded(self) -> bool:
        """Return whether at least one write has completed."""
        return (
            find_last_path(self.spark, f"{self.path}/generation-*/*/_SUCCESS")
            is not None
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, superseding stored rows with the same key and lower precedence."""
        self.upsert_unique(self._winners(rows))

    def upsert_unique(self, rows: DataFrame) -> None:
        """Upsert ``rows`` that are already unique per key, avoiding a shuffle."""
        subdir = "changes" if self._folders() else "base"
        rows.write.mode("append").parquet(f"{self._generation()}/{subdir}")

    def upsert_unseen(self, rows: DataFrame) -> None:
        """Upsert only versions that are not stored yet, so that a rerun writes no rows."""
        version = F.struct(*self.keys, *self.precedence).alias("_version")
        new_versions = self._winners(rows).select("*", version)
        if self._folders():
            new_versions = new_versions.join(
                self.versions().select(version), "_version", "anti"
            )
        self.upsert_unique(new_versions.drop("_version"))

    def read(self) -> DataFrame:
        """Return the current rows. The base is not shuffled as long as the changes are small."""
        base, *deltas = self._parts()
        if not deltas:
            return base
        changes = deltas[0]
        candidates = base.join(changes, list(self.keys), "semi").unionByName(changes)
        unchanged = base.join(changes, list(self.keys), "anti")
        return unchanged.unionByName(self._winners(candidates)).select(*base.columns)

    def read_part(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows for the keys selected by ``key_filter``."""
        return self._winners(key_filter(self.versions()))

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return union_all(self._parts())

    def compact(self) -> None:
        """Rewrite the current rows as a new generation's base, sorted by ``cluster_by`` or key.

        The new generation becomes active once fully written. Older generations are retained for
        readers that still use them.
        """
        next_generation = int(self._generation().rsplit("-", 2)[1]) + 1
        ordered = self.read().orderBy(*(self.cluster_by or self.keys))
        ordered.write.parquet(
            f"{self.path}/generation-{next_generation:06d}-{uuid.uuid4().hex}/base"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        if not self.precedence:
            return rows.dropDuplicates(list(self.keys))
        return get_latest_per_key(rows, self.keys, self.precedence)

    def _generation(self) -> str:
        success_marker = find_last_path(
            self.spark, f"{self.path}/generation-*/base/_SUCCESS"
        )
        if success_marker is None:
            return f"{self.path}/generation-000000-first"
        return success_marker.removesuffix("/base/_SUCCESS")

    def _folders(self) -> list[str]:
        generation = self._generation()
        folders = (f"{generation}/base", f"{generation}/changes")
        return [
            folder
            for folder in folders
            if find_last_path(self.spark, f"{folder}/*.parquet")
        ]

    def _parts(self) -> list[DataFrame]:
        folders = self._folders()
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        base = self.spark.read.parquet(folders[0])
        return [base, *map(self.spark.read.schema(base.schema).parquet, folders[1:])]

"""Parquet sinks that write each micro-batch exactly once.

Each batch is committed to its own directory with a single rename. Writes are idempotent: a batch replayed
after a restart is skipped if its directory already exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hamsieve import storage
from hamsieve.runtime import create_local_df


class AppendTable:
    """Append-only sink that retains the rows of every batch."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._spark = spark
        self._location = location
        self._empty = create_local_df(spark, [], schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self._location}/batch={batch_id + 1}"

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return self._empty
        return (
            self._spark.read.schema(self._empty.schema)
            .parquet(*paths)
            .select(self._empty.columns)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(self._empty.columns)
        if storage.exists(self._spark, self._folder(batch_id)):
            # Stateful operators upstream only commit their state when the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        with storage.staged_write(self._spark, self._folder(batch_id)) as staging_path:
            df.write.parquet(staging_path)

    def batch_count(self) -> int:
        return storage.get_max_partition_value(self._spark, self._location, "batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read(self._folder(batch_id))

    def read(self) -> DataFrame:
        return self._read(self._location) if self.batch_count() else self._empty


class OverwriteTable(AppendTable):
    """Sink in which each batch replaces the table's contents."""

    def read(self) -> DataFrame:
        n_batches = self.batch_count()
        return self.read_batch(n_batches - 1) if n_batches else self._empty


class UpsertTable(AppendTable):
    """Sink that keeps one row per key. ``merge`` must be an associative, schema-preserving aggregation by key.

    Rewriting the table for every batch would make each batch cost as much as all previous ones combined.
    Instead, the lowest set bit of n determines how many recent batches are merged when batch n is written:
    batch 12 is merged with 9 to 11, and batch 16 with all earlier batches. Each row is therefore rewritten
    O(log n) times, and a read merges O(log n) directories.

    A run deletes its own directories one batch after they are superseded, so in-flight reads can finish.
    ``superseded_folders`` lists those left by earlier runs. Use ``compact`` for plain Parquet readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, location, schema)
        self._merge = merge
        self._own_folders: set[str] = set()

    def _folders_covering(self, start_exclusive: int, end_inclusive: int) -> list[str]:
        paths = []
        while end_inclusive > start_exclusive:
            paths.append(self._folder(end_inclusive - 1))
            end_inclusive &= end_inclusive - 1
        return paths

    def add(self, df: DataFrame, batch_id: int) -> None:
        existing_df = self._read(
            *self._folders_covering((batch_id + 1) & batch_id, batch_id)
        )
        is_new_batch = not storage.exists(self._spark, self._folder(batch_id))
        super().add(
            self._merge(df.select(existing_df.columns).unionByName(existing_df)),
            batch_id,
        )

        superseded_paths = self._own_folders - {
            *self._folders_covering(0, batch_id),
            self._folder(batch_id),
        }
        for path in superseded_paths:
            storage.delete_owned_path(self._spark, path)
        self._own_folders -= superseded_paths
        if is_new_batch:
            self._own_folders.add(self._folder(batch_id))

    def read(self) -> DataFrame:
        paths = self._folders_covering(0, self.batch_count())
        return self._merge(self._read(*paths)) if len(paths) > 1 else self._read(*paths)

    def superseded_folders(self) -> list[str]:
        """Return the directories no longer needed to read the table or replay the last batch."""
        n_batches = self.batch_count()
        required_paths = {
            *self._folders_covering(0, n_batches),
            *self._folders_covering(0, n_batches - 1),
        }
        batch_numbers = sorted(
            map(
                int, storage.list_partition_values(self._spark, self._location, "batch")
            )
        )
        return [
            path
            for number in batch_numbers
            if (path := self._folder(number - 1)) not in required_paths
        ]

    def compact(self, location: str) -> DataFrame:
        """Publish the current rows, one per key, as the plain Parquet table ``rows`` at ``location``."""
        return storage.publish_tables(location, {"rows": self.read()})["rows"]

"""Helpers for reading a directory as a stream and processing its micro-batches.

Jobs use ``foreachBatch`` so they can reuse the batch operators unchanged. These include the fallback
joins for lookup tables too large to broadcast, which a streaming plan couldn't express.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hamsieve import storage
from hamsieve.runtime import default_settings, get_partition_count
from hamsieve.sources.tables import SCHEMAS

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# By default Spark ignores new files dated over a week before the newest, which can happen after a backfill or move.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per micro-batch and an optional processing-time trigger interval (e.g. ``"30 seconds"``)."""

    files_per_batch: int = 1000
    follow: str | None = None

    def limit(self, reader: DataStreamReader) -> DataStreamReader:
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
        )


def stream_table(
    spark: SparkSession, location: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the Parquet file or directory at ``location`` using the schema for ``table_name``."""
    reader = trigger_config.limit(spark.readStream.schema(SCHEMAS[table_name]))
    if storage.is_file(spark, location):
        # A streaming source path must be a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(location)


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_location: str,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    state_on_disk: bool = False,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed on restart."""
    spark = stream_df.sparkSession
    trigger_kwargs = (
        {"processingTime": trigger_config.follow}
        if trigger_config.follow
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger_kwargs)
    )

    # A query copies the session's settings at startup, and adaptive execution doesn't size its state partitions.
    state_store_conf = {_STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER} if state_on_disk else {}
    with default_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": get_partition_count(spark),
            **state_store_conf,
        },
    ):
        query = writer.start(checkpointLocation=f"{output_location}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()

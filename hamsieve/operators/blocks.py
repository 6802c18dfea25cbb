"""Vectors packed into bounded-size matrices for iterative algorithms.

Rows are hash-partitioned into blocks by key, so each block is an unbiased sample and frequent labels or
duplicate vectors can't cause skew. Blocks are written once to the shared directory. Each pass then costs one
scan, with no row shuffle and no per-component conversion, and a failed task simply rereads its
blocks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve import storage
from hamsieve.defaults import SEED
from hamsieve.operators.ranking import random_sort_key
from hamsieve.runtime import (
    TemporaryCheckpoints,
    truncate_lineage,
    get_shared_dir,
    small_arrow_batches,
)

Model = TypeVar("Model")
Summary = TypeVar("Summary")
Store = Callable[[DataFrame], DataFrame]

# Large tables are split into blocks of about this size. Small tables are split into a few blocks, provided
# each has enough rows to justify a task. The split is independent of cluster size.
_BLOCK_BYTES = 12 * 2**20
_SMALL_BLOCK_COUNT = 8
_MIN_BLOCK_ROWS = 256

_MAX_BLOCKS_PER_TASK = 32

# Maximum number of partial summaries sent to any one process.
FAN_IN = 32

# Above this total size, summaries are reduced to one before being collected to the driver, unless the
# table is so small that the extra stage would take as long as the pass itself.
_MAX_FETCHED_BYTES = 2**20

_SUMMARY_SCHEMA = "task int, summary binary"


class Block(NamedTuple):
    """The vectors and integer columns of one block, sorted by key."""

    number: int
    vectors: np.ndarray
    columns: dict[str, np.ndarray]


def add(left: tuple, right: tuple) -> tuple:
    """Add two summary tuples element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def _choose_block_count(n_rows: int, block_rows: int, multiple: int) -> int:
    target_count = math.ceil(n_rows / block_rows / multiple) * multiple
    return max(
        1, min(target_count, math.ceil(n_rows / min(block_rows, _MIN_BLOCK_ROWS)))
    )


def _choose_task_count(spark: SparkSession, n_blocks: int) -> int:
    """Choose a task count, preferring a single wave if tasks stay short, since each task returns a summary."""
    return min(
        n_blocks,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_blocks / _MAX_BLOCKS_PER_TASK),
        ),
    )


def _build_block_schema(columns: Iterable[str]) -> str:
    return ", ".join(
        ["block int", "vectors binary", *(f"{name} array<bigint>" for name in columns)]
    )


def _serialize_block(block: Block) -> pa.RecordBatch:
    arrays = {name: [values.astype(np.int64)] for name, values in block.columns.items()}
    return pa.record_batch(
        {
            "block": np.int32([block.number]),
            "vectors": [block.vectors.tobytes()],
            **arrays,
        }
    )


def _unpack(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            vectors = np.frombuffer(
                batch["vectors"][row].as_buffer(), np.float32
            ).reshape(-1, width)
            columns = {
                name: batch[name][row].values.to_numpy()
                for name in batch.schema.names[2:]
            }
            yield Block(batch["block"][row].as_py(), vectors, columns)


def _reduce_task_summaries(
    summaries: Iterator[Summary], combine: Callable
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's summaries to a single row, or yield nothing if there are none."""
    first = next(summaries, None)
    if first is not None:
        payload = pickle.dumps(
            reduce(combine, summaries, first), pickle.HIGHEST_PROTOCOL
        )
        yield pa.record_batch(
            {"task": np.int32([TaskContext.get().partitionId()]), "summary": [payload]}
        )


def _unpickle(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["summary"]
    )


def _shuffle_summaries(summaries: DataFrame, n_tasks: int) -> DataFrame:
    repartitioned_df = (
        summaries.repartitionById(n_tasks, "task")
        if n_tasks > 1
        else summaries.repartition(1)
    )
    return repartitioned_df.sortWithinPartitions("task")


def _tree_reduce_summaries(
    summaries: DataFrame, n_tasks: int, combine: Callable, fan_in: int
) -> DataFrame:
    """Tree-reduce the summaries of ``n_tasks`` tasks until at most ``fan_in`` remain."""
    while n_tasks > fan_in:
        n_tasks = math.ceil(n_tasks / fan_in)
        summaries = _combine_summaries(summaries, n_tasks, combine)
    return summaries


def _combine_summaries(
    summaries: DataFrame, n_tasks: int, combine: Callable
) -> DataFrame:
    return _shuffle_summaries(summaries, n_tasks).mapInArrow(
        lambda batches: _reduce_task_summaries(_unpickle(batches), combine),
        _SUMMARY_SCHEMA,
    )


@dataclass(frozen=True)
class VectorBlocks:
    """A DataFrame with one row per block: ``block``, the packed ``vectors``, and an array per column.

    ``digest`` is a fingerprint of the packed rows. ``store`` materializes these blocks and any derived from them.
    """

    frame: DataFrame
    width: int
    n_rows: int
    n_blocks: int
    n_tasks: int
    digest: int | None
    store: Store
    first_block: int | None

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        vector_col: str,
        width: int,
        columns: Sequence[str],
        seed: int = SEED,
        max_rows: int | None = None,
        block_rows: int | None = None,
        multiple: int = _SMALL_BLOCK_COUNT,
        store: Store = truncate_lineage,
    ) -> VectorBlocks:
        """Pack ``vector_col`` and the integer ``columns`` into blocks by ``keys``. Neither may have missing values.

        Pass ``max_rows``, an upper bound on the row count, to skip the counting scan. Blocks hold up to about
        ``block_rows`` rows. The block count is a multiple of ``multiple`` unless that would make blocks too small.
        """
        n_rows = df.count() if max_rows is None else max_rows
        n_blocks = _choose_block_count(
            n_rows, block_rows or _BLOCK_BYTES // (4 * width), multiple
        )

        def pack_block(table: pa.Table) -> pa.Table:
            table = table.sort_by([(key, "ascending") for key in keys])
            matrix = (
                table["vectors"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), width)
            )
            arrays = {name: table[name].to_numpy() for name in columns}
            return pa.table(
                _serialize_block(Block(table["block"][0].as_py(), matrix, arrays))
            )

        assigned_df = df.select(
            F.pmod(random_sort_key("block", seed, *keys), F.lit(n_blocks))
            .cast("int")
            .alias("block"),
            F.col(vector_col).cast("array<float>").alias("vectors"),
            *dict.fromkeys([*keys, *columns]),
        )
        by_block = assigned_df.repartitionById(
            _choose_task_count(df.sparkSession, n_blocks), "block"
        ).groupBy("block")
        return cls._stored(
            by_block.applyInArrow(pack_block, _build_block_schema(columns)),
            width,
            n_blocks,
            store,
        )

    @classmethod
    def _stored(
        cls, packed_df: DataFrame, width: int, n_blocks: int, store: Store
    ) -> VectorBlocks:
        df = store(packed_df)
        size = F.size(df.columns[-1])
        hashes = F.xxhash64(*df.columns)
        n_rows, digest, first_block = df.agg(
            F.sum(size), F.bit_xor(hashes), F.min("block")
        ).first()
        n_tasks = _choose_task_count(df.sparkSession, n_blocks)
        return cls(
            df, width, n_rows or 0, n_blocks, n_tasks, digest, store, first_block
        )

    def sample(self, n_rows: int) -> VectorBlocks:
        """Sample enough blocks for about ``n_rows`` random rows, materialized separately to keep scans cheap."""
        n_blocks = _SMALL_BLOCK_COUNT * math.ceil(
            self.n_blocks * n_rows / self.n_rows / _SMALL_BLOCK_COUNT
        )
        if 2 * n_blocks > self.n_blocks:
            return self
        sample_df = self.frame.where(F.col("block") < n_blocks)
        repartitioned_df = sample_df.repartitionById(
            _choose_task_count(sample_df.sparkSession, n_blocks), "block"
        )
        return self._stored(repartitioned_df, self.width, n_blocks, self.store)

    @contextmanager
    def cached(self) -> Iterator[VectorBlocks]:
        """Cache the blocks on the executors for repeated passes. Lost blocks are reread from the shared directory."""
        rdd = self.frame._jdf.queryExecution().analyzed().rdd()
        rdd.persist(
            self.frame.sparkSession.sparkContext._getJavaStorageLevel(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )
        try:
            yield self
        finally:
            rdd.unpersist(False)

    @contextmanager
    def in_groups(self, size: int) -> Iterator[Callable[[int], VectorBlocks]]:
        """Yield a function that returns the n-th group of ``size`` blocks. Scanning a group reads no other blocks."""
        if self.n_blocks <= size:
            with self.cached():
                yield lambda _: self
            return
        spark = self.frame.sparkSession
        with storage.staging_area(spark, get_shared_dir(spark)) as staging_dir:
            groups_df = self.frame.withColumn("group", F.expr(f"block div {size:d}"))
            groups_df.write.partitionBy("group").options(
                maxRecordsPerFile=1, compression="none"
            ).parquet(staging_dir)
            first_blocks = dict(groups_df.groupBy("group").min("block").collect())

            def read_group(group_id: int) -> VectorBlocks:
                df = spark.read.schema(self.frame.schema).parquet(
                    f"{staging_dir}/group={group_id}"
                )
                return replace(
                    self,
                    frame=df,
                    n_blocks=size,
                    n_tasks=size,
                    first_block=first_blocks[group_id],
                )

            yield read_group

    def to_rows(
        self, convert: Callable[[Block, Any], pa.RecordBatch], schema: str, model: Any
    ) -> DataFrame:
        """Apply ``convert(block, model)`` to each block and materialize the resulting rows. ``model`` is broadcast."""
        broadcast_model = self.frame.sparkSession.sparkContext.broadcast(model)
        width = self.width

        def convert_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                convert(block, broadcast_model.value)
                for block in _unpack(batches, width)
            )

        with small_arrow_batches(self.frame.sparkSession):
            return self.store(self.frame.mapInArrow(convert_blocks, schema))

    def with_column(
        self, name: str, compute: Callable[[Block, Any], np.ndarray], model: Any
    ) -> VectorBlocks:
        """Add an integer column from ``compute(block, model)`` and materialize the result as new blocks."""

        def append_column(block: Block, local_model: Any) -> pa.RecordBatch:
            return _serialize_block(
                block._replace(
                    columns={**block.columns, name: compute(block, local_model)}
                )
            )

        return replace(
            self,
            frame=self.to_rows(
                append_column,
                _build_block_schema([*self.frame.columns[2:], name]),
                model,
            ),
        )

    def aggregate(
        self,
        summarize: Callable[[Block, Any], Summary],
        combine: Callable[[Summary, Summary], Summary],
        model: Any = None,
        fan_in: int = FAN_IN,
        summary_bytes: int = 0,
    ) -> Summary:
        """Apply ``summarize(block, model)`` to each block and tree-reduce the results. Requires at least one row.

        The sizes of ``model`` and of each summary must not depend on the row count. Summaries are combined
        in a fixed order, so floating-point sums are deterministic across retries. For large summaries, pass
        an estimated ``summary_bytes`` so that the driver collects one combined summary rather than one per task.
        """
        broadcast_model = self.frame.sparkSession.sparkContext.broadcast(model)
        width = self.width

        def summarize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _reduce_task_summaries(
                (
                    summarize(block, broadcast_model.value)
                    for block in _unpack(batches, width)
                ),
                combine,
            )

        summaries = _tree_reduce_summaries(
            self.frame.mapInArrow(summarize_blocks, _SUMMARY_SCHEMA),
            self.n_tasks,
            combine,
            fan_in,
        )
        if (
            self.n_blocks > _SMALL_BLOCK_COUNT
            and summary_bytes * min(self.n_tasks, fan_in) > _MAX_FETCHED_BYTES
        ):
            summaries = _combine_summaries(summaries, 1, combine)
        try:
            with small_arrow_batches(self.frame.sparkSession):
                return reduce(combine, _unpickle(summaries.toArrow().to_batches()))
        finally:
            broadcast_model.destroy()


def _run_update_pass(
    blocks: VectorBlocks,
    model: Broadcast | DataFrame,
    summarize: Callable,
    combine: Callable,
    update: Callable,
) -> DataFrame:
    """Return the updated model as one row. The previous model is sent to ``update`` with the first block's summary."""
    first_block = blocks.first_block
    width = blocks.width
    broadcast_model = model if isinstance(model, Broadcast) else None

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            prev_model = (
                broadcast_model.value
                if broadcast_model
                else pickle.loads(batch["model"][0].as_buffer())
            )
            for block in _unpack(
                [batch if broadcast_model else batch.drop_columns("model")], width
            ):
                yield [prev_model] if block.number == first_block else [], summarize(
                    block, prev_model
                )

    def combine_pairs(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], combine(left[1], right[1])

    def update_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (prev_model,), summary = reduce(combine_pairs, _unpickle(batches))
        yield pa.record_batch(
            {
                "model": [
                    pickle.dumps(update(prev_model, summary), pickle.HIGHEST_PROTOCOL)
                ]
            }
        )

    # Each task reads the single-row model checkpoint directly. A broadcast join would collect it to the driver.
    df = (
        blocks.frame
        if broadcast_model
        else blocks.frame.crossJoin(model.hint("shuffle_replicate_nl"))
    )
    summaries = df.mapInArrow(
        lambda batches: _reduce_task_summaries(
            summarize_blocks(batches), combine_pairs
        ),
        _SUMMARY_SCHEMA,
    )
    reduced_df = _tree_reduce_summaries(
        summaries, blocks.n_tasks, combine_pairs, FAN_IN
    )
    return _shuffle_summaries(reduced_df, 1).mapInArrow(update_model, "model binary")


def fit_iteratively(
    spark: SparkSession,
    model: Model,
    passes: Iterable[VectorBlocks],
    summarize: Callable[[Block, Model], Summary],
    combine: Callable[[Summary, Summary], Summary],
    update: Callable[[Model, Summary], Model],
) -> Model:
    """Fit a model by applying ``model = update(model, blocks.aggregate(summarize, combine, model))`` on each pass.

    Requires at least one pass. Summaries are reduced on the executors, and the model is checkpointed to the shared
    directory between passes. Only the final model is collected to the driver.
    """
    initial_model = spark.sparkContext.broadcast(model)
    checkpoint_df = None
    updated_df = None
    try:
        with TemporaryCheckpoints() as checkpoints:
            for blocks in passes:
                if updated_df is not None:
                    checkpoint_df = checkpoints.store(
                        updated_df, replacing=checkpoint_df
                    )
                updated_df = _run_update_pass(
                    blocks,
                    initial_model if checkpoint_df is None else checkpoint_df,
                    summarize,
                    combine,
                    update,
                )
            return pickle.loads(updated_df.toArrow()["model"][0].as_buffer())
    finally:
        initial_model.destroy()

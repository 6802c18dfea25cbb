"""Session-level helpers: shared scratch space, parallelism and size-checked collection."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hamsieve import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lookup tables larger than this are joined instead of broadcast.
MAX_BROADCAST_BYTES = 128 * 2**20

# An Arrow batch is flushed once it reaches this size, so packed rows at least this large get one batch each.
_SMALL_BATCH_BYTES = 3 * 2**20

# Partitions are considered balanced if none exceeds this multiple of the mean row count.
_MAX_SKEW_RATIO = 1.1


def get_shared_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder for the life of the process. On a
    cluster such a folder would be lost with its machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_scratch_dir(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _is_local(master: str) -> bool:
    return master.startswith("local")


def _get_local_scratch_dir(master: str) -> str:
    if not _is_local(master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} share"
        )
    scratch_dir = tempfile.mkdtemp(prefix="hamsieve-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss.

    Upstream shuffle files remain until driver garbage collection unless ``free_shuffles`` is set.
    """
    get_shared_dir(rows.sparkSession)
    if not free_shuffles:
        return rows.checkpoint()
    isolated_df = rows.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(
        False
    )
    return checkpointed_df


class TemporaryCheckpoints(AbstractContextManager):
    """Context manager for short-lived checkpoints. Only deletes checkpoints that it created."""

    def __init__(self):
        self._written: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Checkpoint ``rows``, then delete the upstream shuffle files and the ``replacing`` checkpoint."""
        checkpointed_df = truncate_lineage(rows, free_shuffles=True)
        self._written[checkpointed_df] = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self.discard(replacing)
        return checkpointed_df

    def discard(self, *checkpointed_dfs: DataFrame | None) -> None:
        for df in checkpointed_dfs:
            if checkpoint_dir := self._written.pop(df, None):
                storage.delete_owned_path(df.sparkSession, checkpoint_dir)

    def __exit__(self, *_) -> None:
        self.discard(*self._written)


def get_input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the tables and checkpoints that ``rows`` is computed from."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            total_bytes += leaf.relation().sizeInBytes()
        elif (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            total_bytes += storage.size_on_disk(
                spark, leaf.rdd().getCheckpointFile().get()
            )
    return total_bytes


def get_partition_count(spark: SparkSession, rows: DataFrame | None = None) -> int:
    """Return the partition count for shuffling ``rows`` before a compute-heavy stage.

    Adaptive execution sizes partitions by bytes and would run such a stage on too few cores. The result is the
    maximum of the core count, the session's shuffle partitions, and the input size divided by
    ``spark.sql.files.maxPartitionBytes``. Spark's default of 200 partitions is ignored in local mode.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        spark.conf.get(conf_key, "1")
        if _is_local(sc.master)
        else spark.conf.get(conf_key)
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return max(
        int(num_partitions),
        sc.defaultParallelism,
        0 if rows is None else get_input_bytes(rows) // split_bytes,
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values the user has already set."""
    applied_defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in applied_defaults.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batch size so Python workers receive multi-megabyte rows one at a time."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _SMALL_BATCH_BYTES}
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def repartition_if_unbalanced(df: DataFrame) -> DataFrame:
    """Like ``repartition_if_small``, but skip the shuffle if the scan is already balanced across all cores.

    Spark splits a medium-sized scan into one partition per core even if a few row groups hold all its rows,
    so per-partition row counts are checked for skew first.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() == num_cores:
        row_counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        if max(row_counts, default=0) <= _MAX_SKEW_RATIO * sum(row_counts) / num_cores:
            return df
    return repartition_if_small(df)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is small enough to broadcast, otherwise return ``None``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    can_broadcast = (
        arrow_table.num_rows <= max_rows and arrow_table.nbytes <= MAX_BROADCAST_BYTES
    )
    return arrow_table if can_broadcast else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    return create_local_df(spark, ([name] for name in names), f"{column} string")

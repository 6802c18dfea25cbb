"""Read and write verdicts as text, preserving the line order of each input file.

A run writes ``output_<YYYYmmdd_HHMMSS>/file_id=<id>/part-*.txt``. Output for a large input is written by
several tasks; concatenating its part files in numeric order gives the full output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import batched, groupby
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve import storage
from hamsieve.functions.scores import parse_verdict_line
from hamsieve.operators.joins import broadcast_if_small
from hamsieve.runtime import truncate_lineage, default_settings, get_partition_count
from hamsieve.sources.raw_files import number_rows
from hamsieve.sources.text_files import LINE_KEYS

TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"
LINES_PER_PART = 250_000

# Holds the model digest and input file metadata, including the id-to-name mapping. Spark's readers skip it.
_INPUTS_DIR = "_inputs"

# If this is unset, Spark launches a separate listing task for each of the many small directories.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Captures the input file id, the writing task's partition id and the part number within that task.
_PART_PATH_PATTERN = r"/file_id=(-?\d+)/part-(\d+)[^/]*\.c(\d+)\.txt$"

_FILES_PER_BATCH = 1024


def output_name(timestamp: str | None = None) -> str:
    """Return a run's output directory name. ``timestamp`` defaults to the current time."""
    run_time = (
        datetime.now()
        if timestamp is None
        else datetime.strptime(timestamp, TIMESTAMP_FORMAT)
    )
    return f"output_{run_time.strftime(TIMESTAMP_FORMAT)}"


def range_partition_lines(lines_df: DataFrame) -> DataFrame:
    """Range-partition by ``file_id, line_no`` so even a single large file is distributed across all tasks."""
    return lines_df.repartitionByRange(
        get_partition_count(lines_df.sparkSession, lines_df), *LINE_KEYS
    )


def _write_parts(
    output_dir: str, lines_per_part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's lines to a mounted directory. Each part is renamed once complete, so retries are idempotent."""
    task_context = TaskContext.get()
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_id"].to_pylist(), batch["line"].to_pylist())
    )
    for file_id, lines in groupby(rows, key=lambda row: row[0]):
        temp_path = Path(
            output_dir, f"file_id={file_id}", f".attempt-{task_context.taskAttemptId()}"
        )
        temp_path.parent.mkdir(exist_ok=True)
        for part_no, part_rows in groupby(
            enumerate(lines), key=lambda indexed_row: indexed_row[0] // lines_per_part
        ):
            with temp_path.open("wb") as stream:
                stream.writelines((line or b"") + b"\n" for _, (_, line) in part_rows)
            temp_path.replace(
                temp_path.with_name(
                    f"part-{task_context.partitionId():05d}.c{part_no:03d}.txt"
                )
            )
    yield from ()


def write_verdict_text(
    verdicts_df: DataFrame,
    files_df: DataFrame,
    output_dir: str,
    model_digest: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Atomically write ``file_id, line_no, line`` rows already partitioned by ``range_partition_lines``.

    On a mounted file system, tasks write part files directly, because Spark's writer may spawn several
    processes per file to set permissions and the driver moves the files into place sequentially.
    """
    spark = verdicts_df.sparkSession
    lines_df = verdicts_df.sortWithinPartitions(*LINE_KEYS).select("file_id", "line")
    with storage.staged_write(spark, output_dir) as staging_dir:
        files_df.select("file_id", "file_name", "revision").write.parquet(
            f"{staging_dir}/{_INPUTS_DIR}/files"
        )
        storage.write_json(
            spark, f"{staging_dir}/{_INPUTS_DIR}/model.json", {"digest": model_digest}
        )
        if mounted_dir := storage.get_mounted_path(spark, staging_dir):
            encoded_df = lines_df.withColumn("line", F.col("line").cast("binary"))
            encoded_df.mapInArrow(
                partial(_write_parts, mounted_dir, lines_per_part), "file_id bigint"
            ).collect()
            storage.write_bytes(spark, f"{staging_dir}/_SUCCESS", b"")
        else:
            lines_df.write.mode("append").partitionBy("file_id").option(
                "maxRecordsPerFile", lines_per_part
            ).text(staging_dir)


def _read_input_metadata(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(
        "file_id bigint, file_name string, revision bigint"
    ).parquet(f"{output_dir}/{_INPUTS_DIR}/files")


def validate_existing_output(
    files_df: DataFrame, output_dir: str, model_digest: str
) -> None:
    """Raise ``FileExistsError`` if the existing output came from a different model or different input files."""
    spark = files_df.sparkSession
    if (
        storage.read_json(spark, f"{output_dir}/{_INPUTS_DIR}/model.json")["digest"]
        != model_digest
    ):
        raise FileExistsError(
            f"{output_dir} holds the verdicts of another model; choose a new stamp"
        )
    metadata_df = _read_input_metadata(spark, output_dir)
    if (
        not metadata_df.unionByName(files_df)
        .groupBy("file_id", "revision")
        .count()
        .where("count <> 2")
        .isEmpty()
    ):
        raise FileExistsError(
            f"{output_dir} holds the verdicts on other input files; choose a new stamp"
        )


def _parse_part_path() -> list[Column]:
    """Extract the input file id, partition id and part number from each row's part file path."""
    return [
        F.regexp_extract("_metadata.file_path", _PART_PATH_PATTERN, group).cast("long")
        for group in (1, 2, 3)
    ]


def _scan_parts(
    spark: SparkSession, output_dir: str, file_format: str, **options: str
) -> DataFrame:
    with default_settings(
        spark, {_LISTING_PARALLELISM_KEY: get_partition_count(spark)}
    ):
        return spark.read.load(
            output_dir, file_format, recursiveFileLookup=True, **options
        )


def read_verdict_text(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read stored verdicts as ``file_id, line_no, text, prediction, line`` rows."""
    file_id, partition_id, part_no = _parse_part_path()
    split_key = F.struct(
        partition_id.alias("task"), part_no.alias("part"), "_metadata.file_block_start"
    )
    raw_df = _scan_parts(spark, output_dir, "text", lineSep="\n")
    lines_df = raw_df.select(
        file_id.alias("file_id"), split_key.alias("split"), F.col("value").alias("line")
    )
    # Coalesce because Spark would otherwise launch a task for every few part files, however small they are.
    numbered_df = number_rows(lines_df.coalesce(get_partition_count(spark, lines_df)))
    prediction, text = parse_verdict_line(F.col("line"))
    return numbered_df.select(
        *LINE_KEYS, text.alias("text"), prediction.alias("prediction"), "line"
    )


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each file's parts incrementally rather than buffering them all. Parts must arrive in order."""

    def summarize_file(file_id: int, parts: Iterator[tuple[int, bytes]]) -> dict:
        digest, n_lines, n_bytes = hashlib.sha256(), 0, 0
        for _, content in parts:
            digest.update(content)
            n_lines = n_lines + content.count(b"\n")
            n_bytes = n_bytes + len(content)
        return {
            "file_id": file_id,
            "n_lines": n_lines,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }

    parts = (
        part
        for batch in batches
        for part in zip(batch["file_id"].to_pylist(), batch["content"].to_pylist())
    )
    summaries = (
        summarize_file(*file_group)
        for file_group in groupby(parts, key=lambda part: part[0])
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(summaries, _FILES_PER_BATCH)
    )


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the line count, size and SHA-256 of the stored output for each input file.

    Single-part outputs are hashed by the task that reads them. SHA-256 must be computed sequentially, so each
    of the few multipart outputs is streamed through a single task.
    """
    file_id, partition_id, part_no = _parse_part_path()
    raw_df = _scan_parts(spark, output_dir, "binaryFile")
    parts_df = raw_df.select(
        file_id.alias("file_id"),
        F.struct(partition_id, part_no).alias("place"),
        "content",
    )
    multipart_ids_df = broadcast_if_small(
        truncate_lineage(
            parts_df.groupBy("file_id").count().where("count > 1").select("file_id")
        )
    )
    single_part_digests_df = parts_df.join(
        multipart_ids_df, "file_id", "left_anti"
    ).select(
        "file_id",
        F.regexp_count(F.col("content").cast("string"), F.lit("\n")),
        F.length("content"),
        F.sha2("content", 256),
    )
    digests_df = (
        parts_df.join(multipart_ids_df, "file_id", "left_semi")
        .repartition("file_id")
        .sortWithinPartitions("file_id", "place")
        .select("file_id", "content")
        .mapInArrow(
            _hash_parts, "file_id bigint, n_lines bigint, n_bytes bigint, sha256 string"
        )
        .union(single_part_digests_df)
    )
    return (
        _read_input_metadata(spark, output_dir)
        .select("file_id", F.lit(output_dir.rpartition("/")[2]).alias("output_name"))
        .join(digests_df.hint("merge"), "file_id", "left")
        .fillna({"n_lines": 0, "n_bytes": 0, "sha256": hashlib.sha256().hexdigest()})
    )

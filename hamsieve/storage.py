"""Atomic writes on any file system that Spark can write to.

A job writes to a hidden staging directory and renames it once complete, so readers never see partial
output. Replacing output adds a numbered version, and the highest version is current; output from
earlier runs is never deleted. Like streaming checkpoints, this relies on an atomic rename and a
single writer per location.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only for paths the caller wrote during this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size_on_disk(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute path if it is on a mounted file system, or ``None`` for HDFS or an object store."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_partition_values(spark: SparkSession, base_dir: str, key: str) -> list[str]:
    """Return the sorted values of the ``<key>=<value>`` partitions under ``base_dir``."""
    fs, hadoop_path = _resolve_path(spark, base_dir)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")
    )


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isFile()
    ]


def get_max_partition_value(spark: SparkSession, base_dir: str, key: str) -> int:
    """Return the highest ``n`` among the ``<key>=<n>`` partitions, or 0 if there are none."""
    return max(map(int, list_partition_values(spark, base_dir, key)), default=0)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Commit staged output by renaming it to ``target_path``, which must not exist yet."""
    fs, hadoop_path = _resolve_path(spark, target_path)
    if fs.exists(hadoop_path):
        raise FileExistsError(target_path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {target_path}")


@contextmanager
def staging_area(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Yield a unique hidden path under ``parent_dir`` and delete anything left there on exit."""
    staging_path = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        delete_owned_path(spark, staging_path)


@contextmanager
def staged_write(spark: SparkSession, target_path: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``target_path`` if the block succeeds."""
    with staging_area(spark, target_path.rpartition("/")[0] or ".") as staging_path:
        yield staging_path
        publish(spark, staging_path, target_path)


class RollingFile:
    """Writer for a series of small files. Each write deletes the previous file written by this instance."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last_written: str | None = None

    def write(self, path: str, content: bytes) -> None:
        with staged_write(self._spark, path) as staging_path:
            write_bytes(self._spark, staging_path, content)
        if self._last_written is not None:
            delete_owned_path(self._spark, self._last_written)
        self._last_written = path


def get_next_version_path(spark: SparkSession, location: str) -> str:
    return (
        f"{location}/version={get_max_partition_value(spark, location, 'version') + 1}"
    )


def get_current_version_path(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest published version at ``location``."""
    version = get_max_partition_value(spark, location, "version")
    if not version:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return f"{location}/version={version}"


def stage_new_version(
    spark: SparkSession, location: str
) -> AbstractContextManager[str]:
    """Stage the version that will replace the current output at ``location``."""
    return staged_write(spark, get_next_version_path(spark, location))


def publish_tables(
    location: str,
    tables: Mapping[str, DataFrame],
    settings: Mapping[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Atomically publish ``tables`` as the next version at ``location`` and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    version_dir = get_next_version_path(spark, location)
    with staged_write(spark, version_dir) as staging_dir:
        for name, df in tables.items():
            df.write.parquet(f"{staging_dir}/{name}")
        if settings is not None:
            write_json(spark, f"{staging_dir}/settings.json", settings)
    return {
        name: spark.read.schema(df.schema).parquet(f"{version_dir}/{name}")
        for name, df in tables.items()
    }

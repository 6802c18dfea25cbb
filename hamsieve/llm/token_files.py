"""Parquet storage for a tokenized corpus, supporting selective reads of tokens and metadata.

``shards/`` contains one file per range of document ids, with one row per document and its token ids in a list
column. Row groups and pages are small, and their indexes cover the sorted ``doc_id`` and ``offset`` columns,
so filtering by document or token range skips all other pages. Reading only lengths prunes the ``ids``
column. ``manifest/`` has one row per shard with its offset in the corpus-wide token stream.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamsieve import storage
from hamsieve.arrays import list_lengths
from hamsieve.llm.batches import (
    limit_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
    release_memory,
    text_slices,
)
from hamsieve.llm.expressions import text_or_empty
from hamsieve.llm.text_encoder import TextEncoder, byte_level_token_sizes
from hamsieve.llm.vocabularies import read_file
from hamsieve.operators.joins import broadcast_if_small
from hamsieve.runtime import get_partition_count

SHARD_SCHEMA = (
    "shard int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc bigint, last_doc bigint, n_docs bigint, shard_tokens bigint, shard_start bigint"

_SLICE_BYTES = 12 * 2**20


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Dictionary encoding suits most vocabularies; delta needs no dictionary."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 uses delta encoding for integers that aren't dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def _encode_in_order(
    texts: DataFrame, tokenizer_json: str, eos_id: int, shards: int
) -> DataFrame:
    """Encode ``texts`` into ``SHARD_SCHEMA`` rows, range-partitioned and sorted by ``doc_id``."""
    limit_arrow_batch_size(texts.sparkSession)
    # Workers retain broadcast values between tasks, so the encoder and its word cache are reused.
    worker_state = texts.sparkSession.sparkContext.broadcast(
        {"parts": (tokenizer_json, byte_level_token_sizes(tokenizer_json))}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(*worker_state.value["parts"])
        encoder, offset = worker_state.value["encoder"], 0
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                ids = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(
                    ids.flatten().to_numpy(),
                    lengths_to_offsets(list_lengths(ids))[1:],
                    eos_id,
                )
                n_tokens = list_lengths(ids).astype(np.int64) + 1
                starts = offset + lengths_to_offsets(n_tokens)
                offset = starts[-1]
                columns = {
                    "offset": starts[:-1],
                    "n_tokens": n_tokens,
                    "ids": build_list_array(ids_with_eos, n_tokens),
                }
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][rows],
                        "doc_id": batch["doc_id"][rows],
                        **columns,
                    }
                )
                release_memory()

    # Hashing spreads a heavily duplicated id across shards and keeps the text out of the range partitioner's sample.
    keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    sorted_df = texts.repartitionByRange(shards, *keys).sortWithinPartitions(*keys)
    return sorted_df.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, SHARD_SCHEMA
    )


@dataclass(frozen=True)
class TokenFiles:
    """Reader for one stored version of a tokenized corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenFiles:
        """Open the latest complete version at ``location``."""
        return cls(spark, storage.get_current_version_path(spark, location))

    def shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, where ``start`` is the document's global token offset."""
        return self._placed(self.shards())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents overlapping the token range ``[start, stop)``, trimmed to that range."""
        shard_start = F.col("shard_start")
        shard = F.col("shard")
        offset = F.col("offset")
        overlap_df = self.manifest().where(
            (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
        )
        first, last = overlap_df.agg(
            F.min(F.struct(shard, shard_start)), F.max(F.struct(shard, shard_start))
        ).first()
        if first is None or start >= stop:
            return self.documents().limit(0)

        # Simple range predicates on the sorted columns can be pushed down to the row-group and page indexes.
        leading_df = self.shards().where(
            (shard == first.shard) & (offset <= max(start - first.shard_start, 0))
        )
        first_offset = leading_df.agg(F.max(offset)).first()[0]
        lower_bound = (shard > first.shard) | (
            (shard == first.shard) & (offset >= first_offset)
        )
        upper_bound = (shard < last.shard) | (
            (shard == last.shard) & (offset < stop - last.shard_start)
        )

        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        docs = self._placed(self.shards().where(lower_bound & upper_bound))
        return docs.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        shard_offsets_df = broadcast_if_small(
            self.manifest().select("shard", "shard_start")
        )
        start = F.col("shard_start") + F.col("offset")
        return df.join(shard_offsets_df, "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> TokenFiles:
    """Encode each ``text`` in full, append ``eos_id``, and publish the ids at ``location`` in ``doc_id`` order.

    Texts are shuffled once, then encoded and written in a single stage, with one shard per task by default.
    A null or empty text encodes to just ``eos_id``, and long texts are never split across rows. Rows with duplicate
    ids are all written, ordered by text hash, and null ids sort last. Empty input produces an empty corpus.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    encoded_df = _encode_in_order(
        texts,
        read_file(tokenizer_path).decode(),
        eos_id,
        shards or get_partition_count(spark, texts),
    )

    with storage.stage_new_version(spark, location) as version_dir:
        encoded_df.write.options(**options).parquet(f"{version_dir}/shards")
        shard_stats_df = (
            TokenFiles(spark, version_dir)
            .shards()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc"),
                F.max("doc_id").alias("last_doc"),
                F.count("*").alias("n_docs"),
                F.sum("n_tokens").alias("shard_tokens"),
            )
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_stats_df.withColumn("shard_start", shard_start).write.parquet(
            f"{version_dir}/manifest"
        )
        settings = {
            "tokenizer": os.path.basename(tokenizer_path),
            "end_id": eos_id,
            **asdict(layout),
        }
        storage.write_json(spark, f"{version_dir}/settings.json", settings)
    return TokenFiles.open(spark, location)


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids as little-endian 32-bit integers, or 0 for null."""

    @F.arrow_udf("bigint")
    def crc32_of_ids(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        spans = pairwise(lengths_to_offsets(list_lengths(id_lists)).tolist())
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in spans], pa.int64()
        )

    return crc32_of_ids(ids)

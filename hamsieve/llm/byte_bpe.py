"""Byte-level BPE encoding and decoding. Each distinct word in the corpus is encoded only once.

Encoding runs in three stages, separated by shuffles:

1. Split texts into words (pre-tokens) in blocks of a few megabytes. Each block is dictionary-encoded: it
   stores its distinct words and the dictionary index of the word at each position.
2. Shuffle the words by hash, so all occurrences of a word land in the same task, which encodes it once.
3. Shuffle the token ids back to their source blocks and join them to the positions by dictionary index.

Words are deduplicated within each block, so frequent words don't become hot keys. A block's words for one hash
bucket are shuffled as a single compressed row, a *payload*, and so are its positions. One row per position would
make the shuffles several times larger than the corpus.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from hamsieve.arrays import list_lengths, not_null
from hamsieve.llm.batches import (
    limit_arrow_batch_size,
    concatenate_segments,
    build_list_array,
    lengths_to_offsets,
    release_memory,
    text_slices,
    to_utf8_bytes,
    weighted_slices,
)
from hamsieve.llm.expressions import text_or_empty
from hamsieve.llm.word_splitter import WordSplitter
from hamsieve.runtime import collect_if_small, create_local_df, get_partition_count

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 16 * 2**20

# The default is one hash bucket per task, up to this limit. More buckets would leave too few words per payload.
DEFAULT_MAX_BUCKETS = 8192

# Row limit for the token table, which is broadcast.
MAX_TOKENS = 2**21

# Number of tokens to decode per chunk.
_DECODE_TOKENS = 2**20

# ``values`` holds concatenated segments of the given ``lengths``: word bytes (token ids after encoding), or each
# text's dictionary indices. Only a block's positions payload has a negative bucket and sets ``asked`` (each
# word's bucket) and the columns after it.
_BUCKET_PAYLOAD_SCHEMA = "block bigint, bucket bigint, lengths array<binary>, values array<binary>, asked array<binary>"


def _compress_varints(values: np.ndarray) -> list[bytes]:
    """Encode non-negative integers as varints and compress each byte plane separately.

    A plane holds the 7-bit groups of equal significance. The eighth bit is the continuation flag.
    """
    planes = []
    while len(values):
        has_more = values > 0x7F
        planes.append(
            zstandard.compress(
                (
                    (values & 0x7F).astype(np.uint8) | (has_more.view(np.uint8) << 7)
                ).data,
                1,
            )
        )
        values = values[has_more] >> 7
    return planes


def _unpack(planes: list[bytes]) -> np.ndarray:
    values = np.empty(0, np.int32)
    for plane in reversed(planes):
        plane_bytes = np.frombuffer(zstandard.decompress(plane), np.uint8)
        values, high_bits = (plane_bytes & 0x7F).astype(np.int32), values
        values[plane_bytes > 0x7F] |= high_bits << 7
    return values


def _dictionary_encode_words(
    texts: pa.Array, splitter: WordSplitter
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words by descending frequency, the word count per text, and each position's index.

    Indices are 1-based. Words that occur only once come last, in order of appearance, so they can share index 0.
    """
    word_lists = splitter.split(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = np.bincount(encoded.indices.to_numpy())
    frequency_order = np.argsort(-word_counts, kind="stable")
    index_map = np.where(word_counts > 1, np.argsort(frequency_order) + 1, 0).astype(
        np.int32
    )
    return (
        encoded.dictionary.take(frequency_order),
        list_lengths(word_lists),
        index_map[encoded.indices.to_numpy()],
    )


def _build_bucket_payloads(
    block_id: int, batch: pa.RecordBatch, splitter: WordSplitter, n_buckets: int
) -> Iterator[dict]:
    words, words_per_text, indices = _dictionary_encode_words(batch["text"], splitter)
    word_buckets = (
        np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64)
        % n_buckets
    )
    positions = {
        "lengths": _compress_varints(words_per_text),
        "values": _compress_varints(indices),
        "asked": _compress_varints(word_buckets),
    }
    yield {
        "block": block_id,
        "bucket": -1 - block_id,
        **positions,
        "keys": batch["keys"].to_pylist(),
    }

    words_by_bucket = words.take(np.argsort(word_buckets, kind="stable"))
    buckets, sizes = np.unique(word_buckets, return_counts=True)
    for bucket, start, size in zip(buckets, lengths_to_offsets(sizes), sizes):
        data, offsets = to_utf8_bytes(words_by_bucket.slice(start, size))
        yield {
            "block": block_id,
            "bucket": bucket,
            "lengths": _compress_varints(np.diff(offsets)),
            "values": _compress_varints(data),
        }


def _decode_payload_words(payload: dict) -> list[str]:
    offsets = lengths_to_offsets(_unpack(payload["lengths"]))
    data = _unpack(payload["values"]).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ).to_pylist()


def _reassemble_block(payloads: pa.Table) -> pa.Table:
    """Rebuild the keys and token ids of a block's texts from its positions and encoded bucket payloads."""
    release_memory()
    payloads = payloads.sort_by("bucket")
    (words_per_text, *id_counts), (indices, *ids) = (
        map(_unpack, payloads[c].to_pylist()) for c in ("lengths", "values")
    )
    word_buckets = _unpack(payloads["asked"][0].as_py())
    empty = np.empty(0, np.int32)
    ids_by_word = build_list_array(
        np.concatenate([empty, *ids]), np.concatenate([empty, *id_counts])
    )
    if len(ids_by_word) != len(word_buckets):
        raise RuntimeError(
            "a block's words and ids don't match; the input must be the same when it is read again"
        )

    is_singleton = indices == 0
    indices[is_singleton] = (
        np.arange(len(word_buckets) - is_singleton.sum(), len(word_buckets)) + 1
    )
    index_to_row = np.argsort(np.argsort(word_buckets, kind="stable")).astype(np.int32)
    ids_by_text = concatenate_segments(
        ids_by_word.take(index_to_row[indices - 1]), words_per_text
    )
    return pa.Table.from_struct_array(payloads["keys"][0].values).append_column(
        "ids", ids_by_text
    )


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    keys: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
    buckets: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return its ``keys`` and token ``ids``, without special tokens.

    BPE merges from ``ranks`` are applied to each match of ``pattern`` independently. A task holds either the
    distinct words of one of the ``buckets`` or one block of texts. Null or empty text yields no ids, and a very
    long text enlarges its block. Keys may be null or duplicated: each input row produces one output row, so
    empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(
        F.struct(*keys).alias("keys"), text_or_empty("text").alias("text")
    )
    n_partitions = get_partition_count(spark, texts)
    n_buckets = buckets or min(n_partitions, DEFAULT_MAX_BUCKETS)
    key_schema = texts.schema["keys"].dataType.toNullable()
    payload_schema = StructType.fromDDL(_BUCKET_PAYLOAD_SCHEMA).add(
        "keys", ArrayType(key_schema)
    )
    arrow_schema = to_arrow_schema(payload_schema)
    splitter = WordSplitter(pattern)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in text_slices(batch["text"], block_bytes):
                payloads = _build_bucket_payloads(
                    next(block_ids), batch[row_slice], splitter, n_buckets
                )
                yield pa.RecordBatch.from_pylist(list(payloads), arrow_schema)
                release_memory()

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken.Encoding(
            "words",
            pat_str="(?s).+",
            mergeable_ranks=broadcast_ranks.value,
            special_tokens={},
        )
        encode_word = cache(lambda word: array("i", encoder.encode_ordinary(word)))
        for batch in batches:
            payloads = batch.to_pylist()
            for payload in (payload for payload in payloads if payload["bucket"] >= 0):
                ids = list(map(encode_word, _decode_payload_words(payload)))
                payload["lengths"] = _compress_varints(
                    np.fromiter(map(len, ids), np.int32)
                )
                payload["values"] = _compress_varints(
                    np.frombuffer(b"".join(ids), np.int32)
                )
            yield pa.RecordBatch.from_pylist(payloads, arrow_schema)

    # Sort so that a retried task builds the same blocks regardless of input row order.
    word_payloads = texts.sortWithinPartitions(
        F.xxhash64("keys"), "keys", "text"
    ).mapInArrow(explode_blocks, payload_schema)
    partition_id = F.when(F.col("bucket") >= 0, F.col("bucket").cast("int")).otherwise(
        F.hash("block")
    )
    id_payloads = word_payloads.repartitionById(n_buckets, partition_id).mapInArrow(
        encode_bucket, payload_schema
    )
    output_schema = StructType(list(key_schema)).add("ids", ArrayType(IntegerType()))
    return (
        id_payloads.repartition(n_partitions, "block")
        .groupBy("block")
        .applyInArrow(_reassemble_block, output_schema)
    )


def build_token_table(spark: SparkSession, ranks: Mapping[bytes, int]) -> DataFrame:
    """Build a lookup table with the ``token_id`` and ``token_bytes`` of every token."""
    return create_local_df(
        spark,
        ((rank, token) for token, rank in ranks.items()),
        "token_id int, token_bytes binary",
    )


def decode(encoded: DataFrame, tokens: DataFrame) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column using the ``tokens`` lookup table.

    The lookup table is size-checked, broadcast and hash-joined to the ids within each partition to avoid a
    shuffle. Empty ``ids`` decode to empty bytes. The result is null if ``ids`` is null or contains a null or
    unknown id. All rows are preserved, and an existing ``decoded`` column is replaced.
    """
    token_table = collect_if_small(
        tokens.select(F.col("token_id").cast("int"), "token_bytes"), MAX_TOKENS
    )
    if token_table is None:
        raise ValueError(
            f"the token table is too large to broadcast; it may have up to {MAX_TOKENS} rows"
        )
    limit_arrow_batch_size(encoded.sparkSession)
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        token_table.drop_null()
    )
    df = encoded.drop("decoded")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids, token_bytes = (
            column.combine_chunks() for column in broadcast_tokens.value.columns
        )
        for batch in batches:
            for chunk in weighted_slices(list_lengths(batch["ids"]), _DECODE_TOKENS):
                ids = batch["ids"][chunk]
                pieces = build_list_array(
                    token_bytes.take(pc.index_in(ids.flatten(), token_ids)),
                    list_lengths(ids),
                )
                yield batch[chunk].append_column(
                    "decoded",
                    pc.if_else(not_null(ids), pc.binary_join(pieces, b""), None),
                )
            release_memory()

    return df.mapInArrow(
        decode_batches, StructType(list(df.schema)).add("decoded", "binary")
    )

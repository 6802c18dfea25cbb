"""Sentence encoders that map a text column to L2-normalized ``array<float>`` vectors.

Texts are tokenized in the JVM and their token vectors are summed in Arrow batches. A null text yields a
null vector, and a text with nothing to encode yields a zero vector.
"""

from __future__ import annotations

import hashlib
from functools import cached_property
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.arrays import (
    count_per_list,
    list_lengths,
    not_null,
    slices,
    to_lists,
    to_matrix,
    to_vectors,
    unit_rows,
)
from hamsieve.defaults import MAX_TOKENS, VECTOR_WIDTH
from hamsieve.functions.text import TOKEN_PATTERN, lower, tokenize
from hamsieve.operators.dictionaries import look_up_by_join
from hamsieve.operators.joins import balanced_left_join
from hamsieve.runtime import MAX_BROADCAST_BYTES, collect_if_small

# Number of texts summed per batch, small enough for the running totals to fit in the CPU cache.
_TEXTS_PER_BATCH = 64

# Maximum number of tokens materialized as Python strings at a time.
_TOKENS_PER_BATCH = 4096


class Encoder(Protocol):
    """Sentence encoder interface. Partitioning and row order are preserved unless ``shuffles`` is true."""

    width: int
    shuffles: bool

    @property
    def settings(self) -> dict[str, Any]:
        """All settings that determine the vectors. They are saved with a model and checked on load."""

    def embed(
        self, df: DataFrame, text_col: str = "text", output_col: str = "embedding"
    ) -> DataFrame:
        """Add the embedding of ``text_col`` as ``output_col``."""


def _sum_and_normalize(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the L2-normalized sum of the ``matrix`` rows in each consecutive segment of ``indices``.

    Texts of similar length are batched and accumulated one token position at a time. Each text is therefore
    summed in token order, independently of the rest of the batch.
    """
    offsets = np.cumsum(lengths) - lengths
    longest_first = np.argsort(-lengths)
    vectors = np.empty((len(lengths), matrix.shape[1]), np.float32)
    for batch in slices(len(lengths), _TEXTS_PER_BATCH):
        text_indices = longest_first[batch]
        batch_offsets = offsets[text_indices]
        batch_lengths = lengths[text_indices]
        totals = np.zeros((len(text_indices), matrix.shape[1]))
        for position, n_active in enumerate(
            np.searchsorted(-batch_lengths, -np.arange(batch_lengths[0]))
        ):
            totals[:n_active] += matrix[indices[batch_offsets[:n_active] + position]]
        vectors[text_indices] = unit_rows(totals)
    return vectors


def _vocabulary_to_arrays(entries: pa.Table, width: int) -> tuple[pa.Array, np.ndarray]:
    """Convert ``token, value`` vocabulary rows to a token array and an embedding matrix."""
    matrix, valid_mask = to_matrix(entries["value"].combine_chunks(), width)
    if not valid_mask.all():
        raise ValueError(f"every token vector must have {width} finite components")
    return entries["token"].combine_chunks(), matrix


def _embed_tokens(
    tokens: pa.Array, known_tokens: pa.Array, matrix: np.ndarray
) -> pa.Array:
    indices = pc.index_in(tokens.flatten(), known_tokens)
    valid_mask = not_null(tokens)
    n_known = count_per_list(tokens, not_null(indices))
    return to_vectors(
        _sum_and_normalize(matrix, indices.drop_null().to_numpy(), n_known[valid_mask]),
        valid_mask,
    )


class TokenEncoder:
    """Sums pretrained token vectors over the first ``max_tokens`` tokens of the lowercased text.

    ``vocabulary_df`` has a unique ``token`` and its ``token_vector``. Out-of-vocabulary tokens are skipped but
    count toward the limit. A small vocabulary is broadcast in full; for a larger one, the most frequent
    tokens are broadcast and the rest are joined.
    """

    def __init__(
        self,
        vocabulary_df: DataFrame,
        width: int = VECTOR_WIDTH,
        max_tokens: int = MAX_TOKENS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.vocabulary = vocabulary_df.select(
            "token", F.col("token_vector").cast("array<float>").alias("value")
        )
        self.width = width
        self.max_tokens = max_tokens
        self._max_broadcast_tokens = max_broadcast_bytes // (4 * width)

    @cached_property
    def settings(self) -> dict[str, Any]:
        size, digest = self.vocabulary.agg(
            F.count("*"), F.bit_xor(F.xxhash64("token", "value"))
        ).first()
        config = {
            "kind": "tokens",
            "width": self.width,
            "max_tokens": self.max_tokens,
            "token_pattern": TOKEN_PATTERN,
        }
        return {**config, "vocabulary_size": size, "vocabulary_digest": digest}

    @property
    def shuffles(self) -> bool:
        return self._whole_vocabulary is None

    def _broadcast(self, entries: pa.Table) -> Broadcast:
        return self.vocabulary.sparkSession.sparkContext.broadcast(
            _vocabulary_to_arrays(entries, self.width)
        )

    @cached_property
    def _whole_vocabulary(self) -> Broadcast | None:
        entries = collect_if_small(self.vocabulary, self._max_broadcast_tokens)
        return None if entries is None else self._broadcast(entries)

    def embed(
        self, df: DataFrame, text_col: str = "text", output_col: str = "embedding"
    ) -> DataFrame:
        tokens = F.slice(tokenize(lower(text_col)), 1, self.max_tokens)
        vocabulary_bc = self._whole_vocabulary
        if vocabulary_bc is None:
            return self._embed_partly_by_join(df, tokens, output_col)

        @F.arrow_udf("array<float>")
        def embed_tokens(batch: pa.Array) -> pa.Array:
            return _embed_tokens(batch, *vocabulary_bc.value)

        return df.withColumn(output_col, embed_tokens(tokens))

    def _embed_partly_by_join(
        self, df: DataFrame, tokens: Column, output_col: str
    ) -> DataFrame:
        """Broadcast vectors for the most frequent tokens, up to the size limit, and join only the rare ones."""
        counts_df = df.select(F.explode(tokens).alias("token")).groupBy("token").count()
        common_df = counts_df.orderBy(F.desc("count"), "token").limit(
            self._max_broadcast_tokens
        )
        common_bc = self._broadcast(
            self.vocabulary.join(common_df, "token", "left_semi").toArrow()
        )
        width = self.width

        @F.arrow_udf("array<string>")
        def get_rare_tokens(batch: pa.Array) -> pa.Array:
            is_rare = ~not_null(pc.index_in(batch.flatten(), common_bc.value[0]))
            return to_lists(
                batch.flatten().filter(is_rare),
                count_per_list(batch, is_rare),
                not_null(batch),
            )

        @F.arrow_udf("array<float>")
        def embed_tokens(batch: pa.Array, matches: pa.Array) -> pa.Array:
            vocabs, matrices = zip(
                common_bc.value,
                _vocabulary_to_arrays(
                    pa.Table.from_struct_array(matches.flatten()), width
                ),
            )
            return _embed_tokens(
                batch, pa.concat_arrays(vocabs), np.concatenate(matrices)
            )

        def to_embedding(lookup_results: Column) -> Column:
            return embed_tokens(
                tokens,
                F.filter(lookup_results, lambda result: result["value"].isNotNull()),
            )

        return look_up_by_join(
            df,
            get_rare_tokens(F.array_distinct(tokens)),
            self.vocabulary,
            to_embedding,
            output_col,
        )


def _token_hash(token: str) -> int:
    """Return the first 60 bits of the token's MD5 digest, a hash that is reproducible across systems."""
    return int(hashlib.md5(token.encode(), usedforsecurity=False).hexdigest()[:15], 16)


def _hash_tokens(tokens: pa.Array, width: int) -> pa.Array:
    """Compute hashed feature vectors, hashing each distinct token once and batching texts to limit memory use."""
    valid_mask = not_null(tokens)
    lengths = list_lengths(tokens)[valid_mask]
    encoded = tokens.flatten().dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    hashes = np.empty(len(encoded.dictionary), np.int64)
    codes = encoded.indices.to_numpy()
    for batch in slices(len(hashes), _TOKENS_PER_BATCH):
        hashes[batch] = [
            _token_hash(token) for token in encoded.dictionary[batch].to_pylist()
        ]
    buckets = hashes % width
    signs = 1.0 - 2 * (hashes // width % 2)
    vectors = np.empty((len(lengths), width), np.float32)
    for batch in slices(len(lengths), _TEXTS_PER_BATCH):
        n_texts = batch.stop - batch.start
        batch_codes = codes[offsets[batch.start] : offsets[batch.stop]]
        flat_indices = (
            np.repeat(np.arange(n_texts) * width, lengths[batch]) + buckets[batch_codes]
        )
        vectors[batch] = unit_rows(
            np.bincount(flat_indices, signs[batch_codes], n_texts * width).reshape(
                -1, width
            )
        )
    return to_vectors(vectors, valid_mask)


class HashingEncoder:
    """Signed feature hashing of all lowercased tokens (Weinberger et al., 2009).

    It needs no model and works for any language, but it is lexical: synonyms get unrelated vectors.
    """

    shuffles = False

    def __init__(self, width: int = VECTOR_WIDTH):
        self.width = width

    @property
    def settings(self) -> dict[str, Any]:
        return {"kind": "hashing", "width": self.width, "token_pattern": TOKEN_PATTERN}

    def embed(
        self, df: DataFrame, text_col: str = "text", output_col: str = "embedding"
    ) -> DataFrame:
        width = self.width

        @F.arrow_udf("array<float>")
        def hash_tokens(tokens: pa.Array) -> pa.Array:
            return _hash_tokens(tokens, width)

        return df.withColumn(output_col, hash_tokens(tokenize(lower(text_col))))


def compute_coverage(messages_df: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Compute truncation and out-of-vocabulary counts for the messages and tokens of each ``corpus``.

    After the join, only unknown tokens and the first token of each message are shuffled, and at most
    ``max_tokens`` are collected per message.
    """
    tokenized_df = messages_df.where(F.col("text").isNotNull()).withColumn(
        "tokens", tokenize(lower("text"))
    )
    truncated_df = tokenized_df.select(
        "corpus",
        "row_id",
        F.size("tokens").alias("n_tokens"),
        F.slice("tokens", 1, encoder.max_tokens).alias("kept"),
    )
    tokens_df = truncated_df.select(
        "corpus", "row_id", "n_tokens", F.posexplode_outer("kept").alias("at", "token")
    )
    known_df = encoder.vocabulary.select("token", F.lit(True).alias("known"))
    per_message_df = (
        balanced_left_join(tokens_df, known_df, "token", spread_by="row_id")
        .where(F.col("known").isNull() | (F.col("at") == 0))
        .groupBy("corpus", "row_id", "n_tokens")
        .agg(
            F.collect_list(F.when(F.col("known").isNull(), F.col("token"))).alias(
                "unknown"
            )
        )
        .select("corpus", "n_tokens", F.size("unknown").alias("n_unknown"), "unknown")
    )
    unknown_df = per_message_df.select(
        "*", F.posexplode_outer("unknown").alias("at", "token")
    )
    is_first_row = F.coalesce("at", F.lit(0)) == 0
    n_kept = F.least("n_tokens", F.lit(encoder.max_tokens))
    return unknown_df.groupBy("corpus").agg(
        F.count_if(is_first_row).alias("n_messages"),
        F.count_if(is_first_row & (F.col("n_tokens") > encoder.max_tokens)).alias(
            "n_truncated"
        ),
        F.count_if(is_first_row & (F.col("n_unknown") == n_kept)).alias("n_unseen"),
        F.sum(F.when(is_first_row, F.col("n_tokens"))).alias("n_tokens"),
        F.sum(F.when(is_first_row, n_kept)).alias("n_kept"),
        F.count("token").alias("n_unknown"),
        F.count_distinct("token").alias("distinct_unknown"),
    )

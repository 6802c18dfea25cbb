"""A sentence encoder backed by a pretrained transformer that has been exported to ONNX.

The executors need the ``onnxruntime`` and ``tokenizers`` packages.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve import storage
from hamsieve.arrays import not_null, slices, to_vectors, unit_rows
from hamsieve.defaults import MAX_TOKENS, VECTOR_WIDTH
from hamsieve.runtime import new_work_dir

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

_TEXTS_PER_CALL = 32


def _load_model(model_dir: str, max_tokens: int):
    import onnxruntime
    from tokenizers import Tokenizer

    # Spark already runs one task per core, so neither library should start its own thread pool.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = TaskContext.get().cpus()

    tokenizer = Tokenizer.from_file(os.path.join(model_dir, TOKENIZER_FILE))
    tokenizer.enable_truncation(max_tokens)
    tokenizer.enable_padding(**{**(tokenizer.padding or {}), "length": None})
    return tokenizer, onnxruntime.InferenceSession(
        os.path.join(model_dir, MODEL_FILE), options
    )


def compute_pooled_embeddings(tokenizer, model, texts: list[str]) -> np.ndarray:
    """Mean-pool each text's hidden states, excluding padding, and L2-normalize the result."""
    encodings = tokenizer.encode_batch_fast(texts)
    mask = np.array([encoding.attention_mask for encoding in encodings], np.int64)
    if not mask.any():
        return np.zeros((len(texts), 1))
    inputs = {
        "input_ids": np.array([encoding.ids for encoding in encodings], np.int64),
        "attention_mask": mask,
        "token_type_ids": np.zeros_like(mask),
    }
    hidden_states = model.run(
        None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
    )[0]
    hidden_states[mask == 0] = 0
    return unit_rows(hidden_states.sum(axis=1))


class TransformerEncoder:
    """Encode text as mean-pooled transformer hidden states, as in Sentence-BERT (Reimers and Gurevych, 2019).

    ``model_dir`` is a directory on shared storage containing ``tokenizer.json`` and ``model.onnx``. The
    model takes ``input_ids`` and ``attention_mask``, and its first output has one hidden state per token.
    Executors read the directory in place if it is mounted; otherwise they download it once.
    """

    shuffles = False

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        width: int = VECTOR_WIDTH,
        max_tokens: int = MAX_TOKENS,
    ):
        self.width = width
        self.max_tokens = max_tokens
        self._spark = spark
        self._model_dir = model_dir.rstrip("/")
        self._mounted_dir = storage.get_mounted_path(spark, self._model_dir)
        if self._mounted_dir is None:
            spark.sparkContext.addFile(self._model_dir, recursive=True)

    @classmethod
    def from_table(cls, files_df: DataFrame) -> TransformerEncoder:
        """Build an encoder from ``file_name, file_bytes`` rows, writing its two files to shared storage."""
        spark = files_df.sparkSession
        model_dir = new_work_dir(spark, "transformer")
        for name in (MODEL_FILE, TOKENIZER_FILE):
            row = (
                files_df.where(F.col("file_name") == name).select("file_bytes").first()
            )
            if row is None:
                raise FileNotFoundError(f"the table of transformer files has no {name}")
            storage.write_bytes(spark, f"{model_dir}/{name}", bytes(row.file_bytes))
        return cls(spark, model_dir)

    @cached_property
    def settings(self) -> dict[str, Any]:
        paths = [f"{self._model_dir}/{name}" for name in (MODEL_FILE, TOKENIZER_FILE)]
        files_df = self._spark.read.format("binaryFile").load(paths)
        digests = dict(
            files_df.select("_metadata.file_name", F.sha2("content", 256)).collect()
        )
        return {
            "kind": "transformer",
            "width": self.width,
            "max_tokens": self.max_tokens,
            "sha256": digests,
        }

    def embed(
        self, df: DataFrame, text: str = "text", output: str = "embedding"
    ) -> DataFrame:
        mounted_dir = self._mounted_dir
        dir_name = self._model_dir.rpartition("/")[2]
        width, max_tokens = self.width, self.max_tokens

        @F.arrow_udf("array<float>")
        def run_transformer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, model = _load_model(
                mounted_dir or SparkFiles.get(dir_name), max_tokens
            )
            for batch in batches:
                # Deduplicate texts so each is encoded once, and batch them by length to reduce padding.
                dict_array = batch.drop_null().dictionary_encode()
                texts = dict_array.dictionary.to_pylist()
                by_length = np.argsort([len(value) for value in texts])
                vectors = np.empty((len(texts), width), np.float32)
                for chunk in slices(len(texts), _TEXTS_PER_CALL):
                    vectors[by_length[chunk]] = compute_pooled_embeddings(
                        tokenizer, model, [texts[i] for i in by_length[chunk]]
                    )
                yield to_vectors(
                    vectors[dict_array.indices.to_numpy()], not_null(batch)
                )

        return df.withColumn(output, run_transformer(text))

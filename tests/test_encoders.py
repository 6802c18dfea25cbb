"""Tests for the token, hashing and transformer encoders."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hamsieve.operators.encoders import HashingEncoder, TokenEncoder, _hash_tokens
from hamsieve.operators.transformer import TransformerEncoder, compute_pooled_embeddings
from hamsieve.runtime import create_local_df
from tests.sample_tables import TEXTS

VOCABULARY = [("east", [3.0, 0.0]), ("north", [0.0, 2.0]), ("west", [-3.0, 0.0])]


def vocabulary(spark, entries=VOCABULARY):
    return create_local_df(spark, entries, "token string, token_vector array<float>")


def embed(spark, encoder, texts):
    embeddings_df = encoder.embed(
        create_local_df(spark, enumerate(texts), "id int, text string")
    )
    return [row.embedding for row in sorted(embeddings_df.collect())]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1000, 16, 0], ids=["broadcast", "partly joined", "joined"]
)
def test_sums_known_token_vectors_up_to_max_tokens(spark, max_broadcast_bytes):
    encoder = TokenEncoder(
        vocabulary(spark), 2, max_tokens=4, max_broadcast_bytes=max_broadcast_bytes
    )
    expected = {
        "EAST north,North": [np.float32(0.6), np.float32(0.8)],
        "x y z north east": [0.0, 1.0],
        "east west": [0.0, 0.0],
        "unknown": [0.0, 0.0],
        "": [0.0, 0.0],
        None: None,
    }
    assert embed(spark, encoder, expected) == list(expected.values())


def test_joined_and_broadcast_vocabularies_produce_identical_vectors(spark, small):
    join_encoder = TokenEncoder(
        small.table("encoder_tokens"), max_broadcast_bytes=2**16
    )
    assert embed(spark, join_encoder, TEXTS) == embed(spark, small.encoder, TEXTS)


def test_invalid_vocabulary_is_rejected(spark):
    with pytest.raises(ValueError, match="2 finite components"):
        embed(spark, TokenEncoder(vocabulary(spark, [("short", [1.0])]), 2), ["short"])


def test_settings_depend_on_vocabulary_content_but_not_order(spark):
    original, reordered, changed = (
        TokenEncoder(vocabulary(spark, entries), 2).settings
        for entries in (
            VOCABULARY,
            VOCABULARY[::-1],
            [*VOCABULARY[:2], ("west", [-3.0, 0.5])],
        )
    )
    assert original == reordered != changed


def test_hashing_uses_full_text_and_ignores_order_and_case(spark):
    prefix = "word " * 1000
    original, reordered, prefix_only, empty, null = embed(
        spark,
        HashingEncoder(64),
        [f"{prefix}Übung", f"übung {prefix.upper()}", prefix, "", None],
    )
    assert original == reordered != prefix_only
    assert np.linalg.norm(original) == pytest.approx(1)
    assert (empty, null) == ([0.0] * 64, None)


def test_hashing_long_texts_keeps_peak_memory_below_twice_output_size():
    tokens = pa.array([[f"word{i}" for i in range(1000)]] * 2000)
    tracemalloc.start()
    try:
        vectors = _hash_tokens(tokens, 768)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        vectors[0] == vectors[-1] == _hash_tokens(tokens[:1], 768)[0]
        and peak_bytes < 2 * vectors.nbytes
    )


def test_transformer_pooling_excludes_padding():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[PAD]": 0, "east": 1, "north": 2})
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_padding()
    hidden_states = np.array([[100.0, 100.0], [3.0, 0.0], [0.0, 2.0]])
    model = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [hidden_states[inputs["input_ids"]]],
    )
    pooled = compute_pooled_embeddings(
        tokenizer, model, ["east north north", "east", ""]
    )
    np.testing.assert_allclose(pooled, [[0.6, 0.8], [1, 0], [0, 0]])


def test_transformer_embeddings_match_unbatched_inference(spark, small):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    files = dict(
        zip(*pq.read_table(small.path("transformer_files")).to_pydict().values())
    )
    tokenizer = tokenizers.Tokenizer.from_buffer(files["tokenizer.json"])
    model = onnxruntime.InferenceSession(files["model.onnx"])
    for text, vector in zip(TEXTS, embed(spark, small.transformer, TEXTS), strict=True):
        if text is None:
            assert vector is None
            continue
        ids = np.array([tokenizer.encode(text).ids])
        mean = model.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[
            0
        ][0].mean(axis=0)
        np.testing.assert_allclose(vector, mean / np.linalg.norm(mean), atol=1e-5)
    assert set(small.transformer.settings["sha256"]) == set(files)


def test_transformer_requires_tokenizer_file(small):
    with pytest.raises(FileNotFoundError, match="tokenizer.json"):
        TransformerEncoder.from_table(
            small.table("transformer_files").where("file_name = 'model.onnx'")
        )

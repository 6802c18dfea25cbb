from __future__ import annotations

import sys

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from hamsieve.llm import byte_bpe
from hamsieve.llm.vocabularies import read_ranks, vocabulary_path
from hamsieve.llm.word_splitter import WordSplitter
from hamsieve.runtime import create_local_df
from tests.llm.samples import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}

# Letters and a digit added in Unicode 17. If treated as punctuation, they are grouped with the contraction's apostrophe.
RECENT_UNICODE_TEXT = "\u088f's a\U000323b0'll \U00011de0't"


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    reference = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    (words,) = WordSplitter(pattern).split(pa.array([text])).to_pylist()
    assert len(set(words) ^ set(reference.decode(reference.encode_ordinary(text)))) == 0


@pytest.mark.parametrize(
    "file_name, options",
    [
        ("byte_bpe_50k.tiktoken", {}),
        ("byte_bpe_multi_50k.tiktoken", {"buckets": 3, "block_bytes": 500}),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, file_name, options):
    ranks = read_ranks(vocabulary_path(file_name))
    reference = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    long_text = " ".join(f"{number} {number}" for number in range(70_000))
    texts = [
        *EDGE_CASE_TEXTS,
        RECENT_UNICODE_TEXT,
        long_text,
        *(generate_text(seed, 60, LANGUAGES[seed % 3]) for seed in range(30)),
    ]
    encoded_df = byte_bpe.encode(documents(spark, texts), ranks, **options)
    rows = sorted(
        byte_bpe.decode(encoded_df, byte_bpe.build_token_table(spark, ranks)).collect()
    )
    assert [row.ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_encode_preserves_rows_with_null_or_duplicate_keys(spark):
    docs_df = create_local_df(
        spark,
        [(1, "ab"), (1, "ab"), (1, "c"), (None, "d"), (2, None)],
        "doc_id bigint, text string",
    )
    name_collision_df = docs_df.withColumns(
        {"ids": F.lit("x"), "block": F.lit("kept"), "keys": F.lit(0)}
    )
    rows = byte_bpe.encode(
        name_collision_df, BYTE_VOCABULARY, keys=["doc_id", "block"]
    ).collect()
    expected = [
        (1, "kept", [97, 98]),
        (1, "kept", [97, 98]),
        (1, "kept", [99]),
        (None, "kept", [100]),
        (2, "kept", []),
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_decode_avoids_shuffle_and_returns_null_for_unknown_ids(spark):
    rows = [(ids, 0) for ids in ([104, 105], [], None, [104, 999], [None])]
    ids_df = create_local_df(spark, rows, "ids array<int>, decoded int")
    decoded_df = byte_bpe.decode(
        ids_df, byte_bpe.build_token_table(spark, BYTE_VOCABULARY)
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_empty_input_returns_no_rows(spark):
    encoded_df = byte_bpe.encode(documents(spark, []), BYTE_VOCABULARY)
    assert (
        byte_bpe.decode(
            encoded_df, byte_bpe.build_token_table(spark, BYTE_VOCABULARY)
        ).collect()
        == []
    )

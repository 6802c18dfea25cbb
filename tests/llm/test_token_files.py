from __future__ import annotations

import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamsieve.llm.text_encoder import TextEncoder, byte_level_token_sizes
from hamsieve.llm.token_files import (
    StorageLayout,
    TokenFiles,
    ids_crc32,
    write_token_files,
)
from hamsieve.llm.vocabularies import vocabulary_path
from hamsieve.runtime import create_local_df
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, 120) for seed in range(1, 300)),
]
SMALL_ROW_GROUP_LAYOUT = StorageLayout(
    row_group_bytes=16_000, page_bytes=2_000, page_rows=8
)


@pytest.fixture(scope="module")
def ids_of():
    return plain.encoder("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> TokenFiles:
    docs_df = (
        documents(spark, TEXTS)
        .withColumns({"ids": F.lit(1), "shard": F.lit("x")})
        .repartition(5)
    )
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    return write_token_files(
        docs_df,
        output_dir,
        vocabulary_path("byte_bpe_50k.json"),
        0,
        SMALL_ROW_GROUP_LAYOUT,
        shards=3,
    )


@pytest.fixture(scope="module")
def by_word() -> TextEncoder:
    tokenizer_json = Path(vocabulary_path("byte_bpe_50k.json")).read_text()
    return TextEncoder(tokenizer_json, byte_level_token_sizes(tokenizer_json))


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.text("  \n\t'sa1.é中\N{NO-BREAK SPACE}\x1c", max_size=12),
        min_size=1,
        max_size=6,
    )
)
def test_word_deduplication_preserves_token_ids(by_word, ids_of, texts):
    assert by_word.encode(pa.array(texts)).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_documents_round_trip_in_order_with_token_offsets(stored, ids_of):
    expected = [[*ids_of(text), 0] for text in TEXTS]
    rows = sorted(stored.documents().withColumn("crc", ids_crc32("ids")).collect())
    assert [row.ids for row in rows] == expected
    assert [row.n_tokens for row in rows] == [len(ids) for ids in expected]
    assert [row.start for row in rows] == list(
        accumulate(map(len, expected), initial=0)
    )[:-1]
    assert [row.crc for row in rows] == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected
    ]


def test_files_are_sorted_and_have_small_indexed_row_groups(stored):
    files = sorted(Path(stored.folder, "shards").glob("*.parquet"))
    assert list(
        chain.from_iterable(pq.read_table(f)["doc_id"].to_pylist() for f in files)
    ) == list(range(len(TEXTS)))
    metadata = pq.read_metadata(files[-1])
    columns = {
        column.path_in_schema: column
        for column in map(metadata.row_group(0).column, range(5))
    }
    assert len(files) == 3 and metadata.num_row_groups > 1
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings


def test_metadata_query_uses_column_pruning_and_predicate_pushdown(stored):
    plan = get_physical_plan(
        stored.documents().where("doc_id = 17").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,17)" in plan and "ids" not in plan.replace(stored.folder, "")


def test_token_range_matches_token_stream_slice(stored, ids_of):
    token_stream = [token for text in TEXTS for token in (*ids_of(text), 0)]
    for start, stop in (
        (0, 3),
        (len(token_stream) // 3, len(token_stream) - 7),
        (len(token_stream), len(token_stream) + 5),
    ):
        rows = sorted(stored.token_range(start, stop).collect())
        assert [token for row in rows for token in row.ids] == token_stream[start:stop]


def test_delta_encoding_with_word_bpe_and_edge_case_doc_ids(spark, tmp_path):
    input_rows = [(None, "last"), (4, "Twice  Over"), (4, "Twice  Over"), (-1, None)]
    docs_df = create_local_df(spark, input_rows, "doc_id int, text string")
    token_files = write_token_files(
        docs_df,
        str(tmp_path),
        vocabulary_path("word_bpe_49k.json"),
        9,
        StorageLayout("delta"),
        shards=1,
    )
    encode = plain.encoder("word_bpe_49k.json")
    rows = sorted(token_files.documents().collect(), key=lambda row: row.start)
    duplicate_row = (4, [*encode("Twice  Over"), 9])
    assert [(row.doc_id, row.ids) for row in rows] == [
        (-1, [9]),
        duplicate_row,
        duplicate_row,
        (None, [*encode("last"), 9]),
    ]
    (shard_path,) = Path(token_files.folder, "shards").glob("*.parquet")
    assert (
        "DELTA_BINARY_PACKED"
        in pq.read_metadata(shard_path).row_group(0).column(4).encodings
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path("byte_bpe_50k.json"), 0
    )
    assert TokenFiles.open(spark, str(tmp_path)).documents().collect() == []

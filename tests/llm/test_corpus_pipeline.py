"""Tests for the corpus pipeline. All documents and credentials are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from hamsieve.runtime import create_local_df
from tests.llm.samples import DOCUMENTS_SCHEMA, LANGUAGES, generate_text

CLEAN_DOCUMENTS = [
    (i, generate_text(i, 80 + i, LANGUAGES[i % 3]), LANGUAGES[i % 3], f"source{i % 4}")
    for i in range(60)
]
DIRTY_DOCUMENTS = [
    (100, CLEAN_DOCUMENTS[0][1].upper().replace(" ", "\n"), "north", "source1"),
    (
        101,
        generate_text(101, 90) + ' password = "hunter2222" ' + generate_text(102, 5),
        "north",
        None,
    ),
    (102, "αυτό είναι ένα κείμενο σε άλλη γλώσσα " * 9, None, "source2"),
    (103, None, "north", "source2"),
    (104, "", None, None),
    (105, generate_text(105, 20_000, "south"), None, "source3"),
    CLEAN_DOCUMENTS[1],
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    work_dir = tmp_path_factory.mktemp("stages")
    results = {}
    rows = [
        (*row, None if row[1] is None else len(row[1]), "kept", "kept")
        for row in CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
    ]
    docs_df = create_local_df(
        spark, rows, f"{DOCUMENTS_SCHEMA}, score string, size string"
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(work_dir)).write.parquet(str(work_dir / name))
        docs_df = spark.read.parquet(str(work_dir / name))
        results[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    return results


def test_all_stages_except_last_preserve_columns(outputs):
    for rows in list(outputs.values())[:-1]:
        assert rows[0].__fields__ == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "score",
            "size",
        ]
        assert all(
            (row.score, row.size, row.n_chars) == ("kept", "kept", len(row.text))
            for row in rows
        )


def test_language_filter_drops_only_unknown_languages_and_empty_texts(outputs):
    assert [row.doc_id for row in outputs["language_id"]] == sorted(
        [*range(60), 1, 100, 101, 105]
    )
    assert outputs["language_id"][-1].lang == "south"


def test_deduplication_drops_only_duplicates(outputs):
    assert [row.doc_id for row in outputs["simhash_near_dedup"]] == [
        *range(60),
        101,
        105,
    ]


def test_secret_scan_masks_only_secrets(outputs):
    expected = [
        row.text.replace("hunter2222", "[SECRET]")
        for row in outputs["simhash_near_dedup"]
    ]
    assert [row.text for row in outputs["secret_scan"]] == expected


def test_source_mix_samples_whole_documents_at_most_twice(outputs):
    assert set(outputs["source_mix"]) <= set(outputs["secret_scan"])
    assert max(Counter(row.doc_id for row in outputs["source_mix"]).values()) == 2


def test_byte_bpe_encodes_every_row_losslessly(outputs):
    assert [row.doc_id for row in outputs["byte_bpe"]] == [
        row.doc_id for row in outputs["source_mix"]
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in outputs["byte_bpe"]
    )


@pytest.mark.parametrize(
    "stage, expected_ids",
    [
        (corpus_pipeline.filter_known_languages, [3, 3]),
        (corpus_pipeline.remove_near_duplicates, [1, 3]),
        (corpus_pipeline.mask_secrets, [None, 1, 2, 3, 3]),
        (corpus_pipeline.mix_to_target_weights, [3, 3, 3]),
        (corpus_pipeline.encode_and_verify, [None, 1, 2, 3, 3]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, stage, expected_ids
):
    rows = [(None, None), (1, None), (2, ""), (3, "said twice"), (3, "said twice")]
    docs_df = create_local_df(
        spark,
        [(*row, None, None, None, 0) for row in rows],
        f"{DOCUMENTS_SCHEMA}, document int",
    )
    assert Counter(
        row.doc_id for row in stage(spark, docs_df, str(tmp_path)).collect()
    ) == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hamsieve.llm.mixing import (
    MixConfig,
    apportion,
    mix_sources,
    make_cyclic_weights,
    compute_source_targets,
    explode_whole_documents,
)
from hamsieve.runtime import create_local_df
from tests.llm import plain
from tests.llm.samples import uses_python_workers

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(make_cyclic_weights([3, 1, 2]), budget=1.5, shards=4)
SOURCES = ("B", "a", "hot", "hot", "hot", "é", None)
ROWS = [
    *((i, " \t".join(["w"] * (i * 7 % 90)), SOURCES[i % 7]) for i in range(400)),
    (400, "w " * 20_000, "a"),
    (401, None, "silent"),
    (None, "w\N{NO-BREAK SPACE}w w", "B"),
    (5, "w w w", "é"),
    (5, "w w w", "é"),
]


@pytest.fixture(scope="module")
def mixed(spark):
    docs_df = create_local_df(spark, ROWS, SCHEMA).withColumns(
        {name: F.lit("x") for name in ("size", "key", "bucket", "row")}
    )
    return mix_sources(docs_df, RECIPE)


def test_quotas_match_sequential_block_allocation(spark):
    targets = {
        "a": 53_000.0,
        "b": 24_000.0,
        "c": 23_000.0,
        "d": 23_000.0,
        "e": 700.0,
        "f": 0.0,
    }
    allocated, expected = Counter(), Counter()
    for block in range(103):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[
            next(shard for shard in range(9) if block < (shard + 1) * 103 // 9),
            next_source,
        ] += 1
    quotas = apportion(
        create_local_df(spark, targets.items(), "source string, target double"), 103, 9
    ).collect()
    assert {
        (row.shard, row.source): row.n_blocks for row in quotas if row.n_blocks
    } == expected


def test_unweighted_sources_are_excluded_and_all_others_can_reach_cap(spark):
    rows = [("a", 10, 1.0), ("b", 20, 5.0), ("c", 100, 0.0), ("d", 100, None)]
    targets_df = compute_source_targets(
        create_local_df(
            spark, rows, "source string, source_size bigint, weight double"
        ),
        1.0,
        2,
    )
    assert {row.source: row.target for row in targets_df.collect()} == {
        "a": 20.0,
        "b": 40.0,
        "c": 0.0,
        "d": 0.0,
    }


def test_sources_meet_targets_and_are_balanced_across_shards(mixed):
    rows = mixed.collect()
    source_sizes = Counter()
    sampled_words = Counter()
    shard_words = Counter()
    for row in rows:
        assert (
            row.size == len((row.text or "").encode().split())
            and 0 <= row.taken <= 2 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        for piece in row.pieces:
            shard_words[row.source, piece.shard] += piece.end - piece.start
    targets = plain.allocate_capped_shares(
        source_sizes,
        {"B": 3, "a": 1, "hot": 2, "silent": 3, "é": 1, None: 2},
        1.5 * source_sizes.total(),
    )

    assert len(rows) == len(ROWS) and not uses_python_workers(mixed)
    assert all(
        (row.source_size, row.target)
        == (source_sizes[row.source], pytest.approx(targets[row.source]))
        for row in rows
    )
    assert sampled_words == pytest.approx(targets, rel=0.005)
    assert all(
        n_words == pytest.approx(targets[source] / 4, rel=0.03)
        for (source, _), n_words in shard_words.items()
    )
    assert (
        max(
            Counter(
                row.source for row in rows if row.size and row.taken % row.size
            ).values()
        )
        <= 2
    )


def test_whole_document_copies_match_sampled_word_counts(mixed):
    copies = Counter(
        row.doc_id for row in explode_whole_documents(mixed).select("doc_id").collect()
    )
    for row in mixed.where("doc_id <> 5").collect():
        assert (
            abs(copies[row.doc_id] * row.size - row.taken) < max(row.size, 1)
            and copies[row.doc_id] <= 2
        )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, mixed):
    def collect_selection(df) -> Counter:
        return Counter(df.select("doc_id", "taken").collect())

    reordered_df = create_local_df(spark, ROWS[::-1], SCHEMA).repartition(3)
    assert collect_selection(mix_sources(reordered_df, RECIPE)) == collect_selection(
        mixed
    )
    assert collect_selection(
        mix_sources(reordered_df, replace(RECIPE, seed=1))
    ) != collect_selection(mixed)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no_rows", "no_words"]
)
def test_empty_or_blank_input_samples_nothing(spark, rows):
    result = mix_sources(create_local_df(spark, rows, SCHEMA), RECIPE).collect()
    assert [(row.size, row.target, row.taken, row.pieces) for row in result] == [
        (0, 0.0, 0, [])
    ] * len(rows)

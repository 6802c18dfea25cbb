"""All keys, passwords and tokens in these tests are synthetic."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from hamsieve.llm.secrets import CHARACTER_CLASSES, find_secrets, redact
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_workers,
)

HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Yw6Hs3Kd5Mf0Gj"


def entropy_spans(text: str) -> list[tuple]:
    """Return reference high-entropy spans, recomputing the entropy of each sliding window from scratch."""
    spans = []
    for char_class in CHARACTER_CLASSES:
        for start in range(len(text) - char_class.window + 1):
            counts = Counter(text[start : start + char_class.window])
            entropy = -sum(
                n / char_class.window * math.log2(n / char_class.window)
                for n in counts.values()
            )
            if (
                set(counts) <= set(char_class.alphabet)
                and entropy >= char_class.min_bits
            ):
                should_merge = (
                    spans and spans[-1][0] == char_class.kind and spans[-1][2] >= start
                )
                spans.append(
                    (
                        char_class.kind,
                        spans.pop()[1] if should_merge else start,
                        start + char_class.window,
                    )
                )
    return spans


def collect_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    rows = (
        find_secrets(documents(spark, texts), **options)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_spans_match_reference_pattern_and_entropy_detection(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "PassWord",
        "ſecret",
        ":",
        " = ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    parts += ["abc", "AKIA", "A" * 16, "0" * 30]

    def make_random_string() -> str:
        alphabet = rng.choice(
            [
                string.hexdigits[:16],
                *(char_class.alphabet for char_class in CHARACTER_CLASSES),
            ]
        )
        return "".join(rng.choices(alphabet, k=rng.randint(15, 45)))

    texts = [
        "".join(
            rng.choice([*parts, make_random_string(), make_random_string()])
            for _ in range(25)
        )
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefgh",
        f"😀 secret='{HEX}'",
        f"{RANDOM_KEY}{'a' * 60}{RANDOM_KEY}",
    ]
    reference_spans = (
        plain.pattern_spans(text or "") + entropy_spans(text or "") for text in texts
    )
    expected = [sorted(spans, key=lambda span: span[1]) for spans in reference_spans]
    assert collect_secret_spans(spark, texts, allow_list=()) == expected
    assert len({span[0] for spans in expected for span in spans}) == 6


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    benign_texts = [
        "123e4567-e89b-42d3-a456-9f6614174c0b",
        "QuickBrownFoxJumpsOverLazyDog2024Factory",
        "/usr/share/quick-brown_fox/jumps/lazy/vow",
        string.ascii_letters,
        f"{RANDOM_KEY}EXAMPLE",
        f"sha256-{RANDOM_KEY}",
        generate_text(1, 500),
    ]
    *benign_spans, key_spans, assignment_spans = collect_secret_spans(
        spark, [*benign_texts, f"use {RANDOM_KEY}.", "password=example"]
    )
    assert benign_spans == [[]] * len(benign_texts)
    assert key_spans == [
        ("entropy_base64", 4, 4 + len(RANDOM_KEY))
    ] and assignment_spans == [("assign", 9, 16)]


def test_long_texts_and_candidates_are_scanned_without_truncation(spark):
    many_secrets = "é token=abcdef " * 20_000
    long_candidate = "aB1" * 10_000 + RANDOM_KEY
    repeated_words = "Word_" * 50_000
    spans = collect_secret_spans(spark, [many_secrets, long_candidate, repeated_words])
    assert (
        spans[0] == plain.pattern_spans(many_secrets)
        and [span[2] for span in spans[1]] == [len(long_candidate)]
        and not spans[2]
    )


def test_redaction_merges_overlapping_spans(spark):
    texts = [f'😀 token = "{HEX}" and {RANDOM_KEY} é', HEX, "clean", "", None]
    redacted_df = find_secrets(documents(spark, texts)).select(
        "doc_id", redact(F.col("text"), F.col("secrets"))
    )
    expected = ['😀 token = "[SECRET]" and [SECRET] é', "[SECRET]", *texts[2:]]
    assert [row[1] for row in sorted(redacted_df.collect())] == expected
    assert not uses_python_workers(redacted_df) and "Exchange" not in get_physical_plan(
        redacted_df
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs_df = documents(spark, ["passwd:hunter22"]).withColumns(
        {"secrets": F.lit(1), "start": F.lit("kept")}
    )
    assert [
        (row.secrets[0].end, row.start)
        for row in find_secrets(docs_df.union(docs_df)).collect()
    ] == [(15, "kept")] * 2
    assert collect_secret_spans(spark, []) == []

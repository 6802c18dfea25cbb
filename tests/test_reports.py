"""Tests for reports, using synthetic messages and hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from hamsieve.operators.classifier import WEIGHTS_SCHEMA, Classifier
from hamsieve.operators.cleaning import Cleaner, top_terms
from hamsieve.operators.encoders import TokenEncoder, compute_coverage
from hamsieve.operators.evaluation import compute_epoch_loss
from hamsieve.plans import reports
from hamsieve.runtime import create_local_df, create_names_df


@pytest.fixture(scope="module")
def encoder(spark) -> TokenEncoder:
    vocabulary_df = create_local_df(
        spark,
        [("win", [1.0]), ("tea", [-1.0])],
        "token string, token_vector array<float>",
    )
    return TokenEncoder(vocabulary_df, width=1, max_tokens=3)


def test_terms_are_ranked_by_document_frequency_then_alphabetically(spark):
    rows = [
        ("spam", "win win win cash"),
        ("spam", "cash now"),
        ("spam", ""),
        ("ham", "tea"),
    ]
    ranked_df = top_terms(
        create_local_df(spark, rows, "label string, cleaned string"), n_terms=2
    )
    assert sorted(ranked_df.collect()) == [
        ("ham", 1, "tea", 1, 1),
        ("spam", 1, "cash", 2, 2),
        ("spam", 2, "now", 1, 1),
    ]


def test_coverage_counts_truncated_and_unknown_tokens(spark, encoder):
    texts = ["WIN x x tea z", "x y", "", None, "tea"]
    messages_df = create_local_df(
        spark,
        [("sms", *row) for row in enumerate(texts)],
        "corpus string, row_id int, text string",
    )
    assert compute_coverage(messages_df, encoder).first().asDict() == {
        "corpus": "sms",
        "n_messages": 4,
        "n_truncated": 1,
        "n_unseen": 2,
        "n_tokens": 8,
        "n_kept": 6,
        "n_unknown": 4,
        "distinct_unknown": 2,
    }


def test_scaled_loss_gives_partial_last_batch_full_weight(spark):
    rows = [
        (9, "m", [0.0, math.log(7)], 0),
        (1, "m", [0.0, 0.0], 1),
        (2, "m", [math.log(3), 0.0], 1),
    ]
    scored_df = create_local_df(
        spark, rows, "id int, model_name string, logits array<double>, label_id int"
    )
    (row,) = compute_epoch_loss(
        scored_df, "id", create_names_df(spark, "model_name", ["m"]), batch_size=2
    ).collect()
    assert row[1:] == pytest.approx((3, 2, 2 * math.log(2), 4.5 * math.log(2) / 2000))


def test_spam_rates_include_duplicate_deliveries(spark):
    rows = [("a", 1, 1), ("a", 1, 1), ("a", 2, 0), ("a", 3, 1), ("b", 1, 0)]
    rates_df = reports.spam_rates_by_sender(
        create_local_df(spark, rows, "sender string, msg_id int, prediction int")
    )
    assert sorted(rates_df.collect()) == [("a", 4, 3, 3, 0.75), ("b", 1, 1, 0, 0.0)]


def test_cleaning_recovers_obfuscated_word(spark, encoder):
    weights_df = create_local_df(
        spark, [("m", 0, 0, 0.0, [0.0]), ("m", 0, 1, 0.0, [1.0])], WEIGHTS_SCHEMA
    )
    messages_df = create_local_df(
        spark, [(1, "win"), (1, "w.i.n"), (0, "tea")], "label_id int, text string"
    )
    cleaners = {"none": Cleaner(()), "no_marks": Cleaner(["remove_punctuation"])}
    report_df = reports.compare_cleaners(
        messages_df, cleaners, encoder, Classifier.from_table(weights_df, "m", (1, 2))
    )
    assert sorted(
        report_df.select(
            "cleaning", "n_changed", "tn", "fp", "fn", "tp", "accuracy_pct"
        ).collect()
    ) == [
        ("no_marks", 1, 1, 0, 0, 2, 100),
        ("none", 0, 1, 0, 1, 1, 66),
    ]

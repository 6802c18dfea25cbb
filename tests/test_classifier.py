"""Tests for classifier scoring, validation, persistence and evaluation."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsieve import storage
from hamsieve.functions import scores
from hamsieve.operators import evaluation
from hamsieve.operators.classifier import (
    WEIGHTS_SCHEMA,
    Classifier,
    InvalidCheckpoint,
    validate_checkpoints,
)
from hamsieve.operators.encoders import HashingEncoder
from hamsieve.operators.features import Featurizer
from hamsieve.operators.network import compute_logits
from hamsieve.queries.dataset import Dataset
from hamsieve.queries.scoring import score_margin_quantiles
from hamsieve.runtime import create_local_df
from hamsieve.sources.models import (
    FeatureMismatch,
    ModelSource,
    precomputed_feature_settings,
    load_model,
    save_model,
)

WIDTHS = (3, 1, 2)
UNITS = [
    ("m", 0, 0, -1.0, [1.0, 2.0, 3.0]),
    ("m", 1, 0, 0.5, [-1.0]),
    ("m", 1, 1, 0.5, [1.0]),
]


def test_scores_match_hand_computed_values(spark):
    classifier = Classifier.from_table(
        create_local_df(spark, UNITS[::-1], WEIGHTS_SCHEMA), "m", WIDTHS
    )
    vectors = [
        [1.0, 1.0, 1.0],
        [0.0, 0.0, 0.0],
        None,
        [1.0],
        [1.0, None, 1.0],
        [1.0, math.inf, 1.0],
    ]
    scored_df = classifier.score(
        create_local_df(spark, zip(vectors), "embedding array<float>").coalesce(1)
    )
    assert scored_df.drop("embedding").collect() == [
        ([-4.5, 5.5], 1),
        ([0.5, 0.5], 0),
        *[(None, None)] * 4,
    ]


def test_logits_are_bitwise_identical_across_batch_sizes_and_positions(small):
    model = small.classifier("rev1")
    vector = np.random.default_rng(0).normal(size=768).astype(np.float32)
    batch_logits = [
        compute_logits(model.parameters, model.widths, np.tile(vector, (size, 1)))
        for size in (1, 7, 333)
    ]
    assert len(np.unique(np.vstack(batch_logits), axis=0)) == 1


@pytest.mark.parametrize(
    "units, faults",
    [
        (UNITS[1:], (1, 0, 0, 0)),
        (
            [
                *UNITS,
                ("m", 1, 2, 0.0, []),
                ("m", -1, 0, 0.0, []),
                ("m", 9, 0, math.nan, []),
            ],
            (0, 3, 0, 1),
        ),
        ([*UNITS[:2], ("m", 1, -1, 0.5, [1.0])], (1, 1, 0, 0)),
        ([*UNITS[:2], UNITS[1]], (1, 0, 0, 0)),
        ([("m", 0, 0, 0.0, [None]), *UNITS[1:]], (0, 0, 1, 1)),
        ([*UNITS[:2], ("m", 1, 1, 0.0, [-math.inf])], (0, 0, 0, 1)),
    ],
)
def test_invalid_checkpoints_are_reported_and_rejected(spark, units, faults):
    weights_df = create_local_df(spark, units, WEIGHTS_SCHEMA)
    assert validate_checkpoints(weights_df, WIDTHS).first()[3:] == (*faults, False)
    with pytest.raises(InvalidCheckpoint):
        Classifier.from_table(weights_df, "m", WIDTHS)


@pytest.mark.parametrize("name", ["rev0", "rev3", "absent"])
def test_unreleased_checkpoints_are_rejected(small, name):
    with pytest.raises(InvalidCheckpoint, match=name):
        small.classifier(name)


def test_model_load_validates_feature_compatibility(spark, small, tmp_path, caplog):
    classifier = small.classifier("rev1")
    source = ModelSource(str(tmp_path))
    save_model(spark, classifier, source.location, small.featurizer().settings)
    assert np.array_equal(
        source.load(spark, small.featurizer()).parameters, classifier.parameters
    )
    with pytest.raises(FeatureMismatch, match="cleaning"):
        source.load(spark, small.featurizer("lemmas"))
    with pytest.raises(FeatureMismatch, match="encoder.kind"):
        source.load(spark, Featurizer(HashingEncoder()))
    with pytest.raises(FeatureMismatch, match="label_codes.ham was 0"):
        source.load(spark, labels=("spam", "ham"))

    save_model(spark, classifier, source.location, {"encoder": small.encoder.settings})
    with pytest.raises(FeatureMismatch, match="cleaning was None"):
        source.load(spark, small.featurizer("lemmas"))

    save_model(spark, classifier, source.location, precomputed_feature_settings(768))
    assert (
        source.load(spark, Featurizer(HashingEncoder())).name == "rev1"
        and "are unknown" in caplog.text
    )
    with pytest.raises(FeatureMismatch, match="encoder.width"):
        source.load(spark, Featurizer(HashingEncoder(384)))


def test_interrupted_save_preserves_previous_model(spark, small, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    save_model(spark, small.classifier("rev1"), str(tmp_path), {})
    monkeypatch.setattr(storage, "write_json", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        save_model(spark, small.classifier("rev2"), str(tmp_path), {})
    assert load_model(spark, str(tmp_path)).name == "rev1"
    assert [path.name for path in tmp_path.iterdir()] == ["version=1"]


@pytest.mark.parametrize(
    "actual, predicted, expected",
    [
        (
            [0, 0, 0, 1, 1, 1, 1],
            [0, 0, 1, 1, 1, 0, 0],
            (2, 1, 2, 2, 57, 2 / 3, 1 / 2, 4 / 7),
        ),
        ([0, 0, 1], [0, 0, 0], (2, 0, 1, 0, 66, None, 0, None)),
        ([0, 1], [1, 0], (0, 1, 1, 0, 0, 0, 0, None)),
    ],
)
def test_metrics(spark, actual, predicted, expected):
    scored_df = create_local_df(
        spark, zip(actual, predicted), "label_id bigint, prediction bigint"
    )
    assert tuple(evaluation.evaluate(scored_df).first()) == pytest.approx(expected)


def test_loss_stays_finite_for_large_logits(spark):
    logits_df = create_local_df(
        spark,
        [([0, 0], 1), ([9e5, -1e5], 1), ([9e5, -1e5], 0)],
        "logits array<double>, label_id int",
    )
    losses = logits_df.select(
        scores.cross_entropy(F.col("logits"), F.col("label_id"))
    ).collect()
    assert [loss for (loss,) in losses] == pytest.approx([math.log(2), 1e6, 0])


def test_spam_threshold_is_exclusive(spark):
    scored_df = create_local_df(
        spark,
        [([0, 0], 1), ([900, 0], 1), ([0, 900], 0)],
        "logits array<double>, label_id int",
    )
    counts = (
        evaluation.threshold_sweep(scored_df)
        .sort("threshold_pct")
        .select("tn", "fp", "fn", "tp")
        .collect()
    )
    assert counts == [(0, 1, 1, 1)] * 49 + [(0, 1, 2, 0)] * 50


@pytest.mark.parametrize("dataset", ["large_dir", "awkward_dir"])
def test_approximate_margin_quantiles_are_within_tolerance(spark, request, dataset):
    data = Dataset(spark, request.getfixturevalue(dataset))
    scored_df = data.score(data.table("message_feed").dropna(subset="text"), "rev2")
    margins_pdf = scored_df.selectExpr(
        "date(received_at) AS day", "logits[1] - logits[0] AS margin"
    ).toPandas()
    rows = score_margin_quantiles(spark, data.folder).collect()
    assert len(rows) == 7 * margins_pdf.day.nunique()
    for day, percentile, n_scored, quantile in rows:
        daily_margins = margins_pdf.margin[margins_pdf.day == day]
        assert n_scored == len(daily_margins)
        assert (
            100 * (daily_margins < quantile).mean() - 0.2
            <= percentile
            <= 100 * (daily_margins <= quantile).mean() + 0.2
        )

"""Classifier persistence.

A model location holds numbered versions, each with a ``weights`` table and a ``settings.json`` that
records the layer widths, label codes and feature settings. Versions are published atomically, so an
interrupted save can't be loaded and leaves the previous model in place.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hamsieve import storage
from hamsieve.defaults import LABELS, VECTOR_WIDTH
from hamsieve.operators.classifier import (
    Classifier,
    InvalidCheckpoint,
    validate_checkpoints,
)
from hamsieve.operators.features import Featurizer
from hamsieve.operators.labels import LabelNames, label_codes
from hamsieve.sources.tables import read_table

logger = logging.getLogger(__name__)

_UNKNOWN_FEATURES_WARNING = (
    "the encoder and cleaning of %s are unknown; only its input width is checked"
)


class FeatureMismatch(ValueError):
    """Raised when the label codes or feature settings differ from those a model was trained with."""


def save_model(
    spark: SparkSession,
    classifier: Classifier,
    location: str,
    feature_settings: dict[str, Any],
    history: Sequence[NamedTuple] = (),
    labels: LabelNames = LABELS,
) -> None:
    """Publish ``classifier`` and its ``feature_settings`` as the next version at ``location``."""
    if not np.isfinite(classifier.parameters).all():
        raise InvalidCheckpoint(
            f"checkpoint {classifier.name!r} has values that aren't finite"
        )
    settings = {
        "name": classifier.name,
        "widths": classifier.widths,
        "label_codes": label_codes(labels),
        "features": feature_settings,
        "history": [report._asdict() for report in history],
    }
    storage.publish_tables(
        location, {"weights": classifier.to_table(spark).coalesce(1)}, settings
    )
    logger.info("saved model %s to %s", classifier.name, location)


def precomputed_feature_settings(width: int) -> dict[str, Any]:
    """Return feature settings for a model trained on precomputed vectors, where only the width is known."""
    return {"encoder": {"width": width}}


def load_weights(spark: SparkSession, location: str) -> DataFrame:
    """Read the weights table of the current version at ``location``."""
    return read_table(
        spark,
        f"{storage.get_current_version_path(spark, location)}/weights",
        "model_weights",
    )


def _diff_settings(saved: Any, requested: Any, key_path: str) -> Iterator[str]:
    """Recursively yield a message for each setting that differs, including those present on only one side."""
    if isinstance(saved, dict) and isinstance(requested, dict):
        for key in saved | requested:
            yield from _diff_settings(
                saved.get(key), requested.get(key), f"{key_path}.{key}"
            )
    elif saved != requested:
        yield f"{key_path} was {saved!r} in training but is {requested!r}"


def _diff_feature_settings(
    saved: dict[str, Any], requested: dict[str, Any], model_desc: str
) -> list[str]:
    """List feature setting mismatches. For a model trained on precomputed vectors, warn and compare only the width."""
    if saved != requested and saved.get("encoder", {}).keys() == {"width"}:
        logger.warning(_UNKNOWN_FEATURES_WARNING, model_desc)
        requested = precomputed_feature_settings(requested["encoder"]["width"])
    return list(_diff_settings(saved, requested, "features"))


def _raise_on_mismatch(differences: Sequence[str], model_desc: str) -> None:
    if differences:
        raise FeatureMismatch(f"{model_desc} doesn't fit: {'; '.join(differences)}")


def load_model(
    spark: SparkSession,
    location: str,
    feature_settings: dict[str, Any] | None = None,
    labels: LabelNames | None = None,
) -> Classifier:
    """Load the current version at ``location``, validating it against ``feature_settings`` and ``labels`` if given."""
    version_dir = storage.get_current_version_path(spark, location)
    model_desc = f"the model at {location}"
    settings = storage.read_json(spark, f"{version_dir}/settings.json")
    if feature_settings is not None:
        _raise_on_mismatch(
            _diff_feature_settings(settings["features"], feature_settings, model_desc),
            model_desc,
        )
    if labels is not None:
        _raise_on_mismatch(
            list(
                _diff_settings(
                    settings["label_codes"], label_codes(labels), "label_codes"
                )
            ),
            model_desc,
        )
    weights_df = read_table(spark, f"{version_dir}/weights", "model_weights")
    return Classifier.from_table(weights_df, settings["name"], settings["widths"])


def save_and_reload(
    spark: SparkSession,
    classifier: Classifier,
    location: str,
    feature_settings: dict[str, Any],
    history: Sequence[NamedTuple] = (),
    labels: LabelNames = LABELS,
) -> Classifier:
    """Save a classifier and return the reloaded copy, verifying that its parameters round-trip exactly."""
    save_model(spark, classifier, location, feature_settings, history, labels)
    reloaded = load_model(spark, location, feature_settings, labels)
    if not np.array_equal(reloaded.parameters, classifier.parameters):
        raise OSError(f"model {classifier.name!r} came back changed from {location}")
    return reloaded


class ModelSource(NamedTuple):
    """Reference to a classifier: a saved model location, or a ``checkpoint`` in a standalone weights table."""

    location: str
    checkpoint: str | None = None

    def load(
        self,
        spark: SparkSession,
        featurizer: Featurizer | None = None,
        labels: LabelNames | None = None,
    ) -> Classifier:
        """Load and validate the classifier, checking ``featurizer`` and ``labels`` against any available metadata."""
        if self.checkpoint is None:
            return load_model(
                spark, self.location, featurizer and featurizer.settings, labels
            )
        if featurizer is not None:
            model_desc = f"checkpoint {self.checkpoint!r}"
            requested = precomputed_feature_settings(featurizer.encoder.width)
            logger.warning(_UNKNOWN_FEATURES_WARNING, model_desc)
            _raise_on_mismatch(
                _diff_feature_settings(self.features(spark), requested, model_desc),
                model_desc,
            )
        return Classifier.from_table(
            read_table(spark, self.location, "model_weights"), self.checkpoint
        )

    def _settings(self, spark: SparkSession) -> dict[str, Any]:
        if self.checkpoint is not None:
            return {
                "features": precomputed_feature_settings(VECTOR_WIDTH),
                "label_codes": label_codes(),
            }
        return storage.read_json(
            spark,
            f"{storage.get_current_version_path(spark, self.location)}/settings.json",
        )

    def features(self, spark: SparkSession) -> dict[str, Any]:
        """Return the known feature settings used to train the model."""
        return self._settings(spark)["features"]

    def labels(self, spark: SparkSession) -> LabelNames:
        """Return the model's two class names, ordered by label code."""
        codes = self._settings(spark)["label_codes"]
        return tuple(sorted(codes, key=codes.get))


def model_digest(classifier: Classifier, featurizer: Featurizer) -> str:
    """Hash everything a verdict depends on besides the text: layer widths, weights and feature settings."""
    settings_json = json.dumps([classifier.widths, featurizer.settings], sort_keys=True)
    return hashlib.sha256(
        settings_json.encode() + classifier.parameters.tobytes()
    ).hexdigest()


def load_valid_checkpoints(weights_df: DataFrame) -> Iterator[Classifier]:
    """Yield a classifier for each valid checkpoint in a weights table, logging and skipping invalid ones."""
    for report in sorted(validate_checkpoints(weights_df).collect()):
        if report.valid:
            yield Classifier.from_table(weights_df, report.model_name)
        else:
            logger.warning("skipping invalid checkpoint: %s", report.asDict())

"""The feature extraction pipeline, from raw text to embedding."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from hamsieve.operators.cleaning import Cleaner
from hamsieve.operators.encoders import Encoder


@dataclass(frozen=True)
class Featurizer:
    """Cleans and then encodes text. No cleaning steps are applied by default.

    Training and inference must use the same featurization, so ``settings`` are saved with the
    classifier and checked when it is loaded.
    """

    encoder: Encoder
    cleaner: Cleaner = field(default_factory=lambda: Cleaner(steps=()))

    @property
    def settings(self) -> dict[str, Any]:
        return {
            "cleaning": list(self.cleaner.steps),
            "tokenizer": self.cleaner.tokenizer,
            "encoder": self.encoder.settings,
        }

    @property
    def shuffles(self) -> bool:
        """Whether any dictionary is large enough to require a shuffle join."""
        return self.cleaner.shuffles or self.encoder.shuffles

    def transform(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the ``cleaned`` text and its ``embedding``."""
        return self.encoder.embed(self.cleaner.clean(df, text_col), "cleaned")

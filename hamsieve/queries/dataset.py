"""A directory with one ``<name>.parquet`` per input table, and the encoder and models built from it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hamsieve.operators.classifier import Classifier
from hamsieve.operators.cleaning import PRESETS, Cleaner
from hamsieve.operators.dictionaries import Lemmatizer, StopList
from hamsieve.operators.encoders import TokenEncoder
from hamsieve.operators.features import Featurizer
from hamsieve.operators.labels import select_label_text
from hamsieve.operators.transformer import TransformerEncoder
from hamsieve.operators.vector_table import VectorTable
from hamsieve.runtime import repartition_if_small
from hamsieve.sources.models import ModelSource
from hamsieve.sources.tables import read_table

# The released checkpoints: one for message files and one for the live feed.
FILE_MODEL = "rev1"
FEED_MODEL = "rev2"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def corpus(self, layout: str) -> DataFrame:
        return select_label_text(self.table(f"{layout}_corpus"), layout)

    def both_corpora(self) -> DataFrame:
        return self.corpus("mail").unionByName(self.corpus("sms"))

    def vectors(self) -> VectorTable:
        """Return the valid, non-zero input vectors, regardless of label."""
        return VectorTable(self.table("sentence_vectors"))

    @cached_property
    def encoder(self) -> TokenEncoder:
        return TokenEncoder(self.table("encoder_tokens"))

    @cached_property
    def transformer(self) -> TransformerEncoder:
        return TransformerEncoder.from_table(self.table("transformer_files"))

    @cached_property
    def _lemmatizer(self) -> Lemmatizer:
        return Lemmatizer(self.table("noun_lexicon"), self.table("noun_exceptions"))

    def cleaner(self, steps: tuple[str, ...]) -> Cleaner:
        """Build a cleaner, loading only the dictionaries that ``steps`` require."""
        stop_list = (
            StopList(self.table("stop_words")) if "remove_stopwords" in steps else None
        )
        return Cleaner(
            steps, stop_list, self._lemmatizer if "lemmatize" in steps else None
        )

    def featurizer(self, preset: str = "none") -> Featurizer:
        return Featurizer(self.encoder, self.cleaner(PRESETS[preset]))

    def model(self, checkpoint: str) -> ModelSource:
        return ModelSource(self.path("model_weights"), checkpoint)

    def classifier(self, checkpoint: str) -> Classifier:
        return self.model(checkpoint).load(self.spark)

    def score(self, df: DataFrame, checkpoint: str) -> DataFrame:
        """Score the raw ``text`` column, adding ``logits`` and ``prediction``."""
        return self.classifier(checkpoint).score(
            self.encoder.embed(repartition_if_small(df))
        )

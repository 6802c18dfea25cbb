"""Balancing, splitting and batching the corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsieve.operators import sampling
from hamsieve.operators.labels import get_valid_messages
from hamsieve.plans.training import CORPUS_KEYS, prepare_training_set
from hamsieve.queries.dataset import Dataset
from hamsieve.runtime import new_work_dir


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the SMS corpus so that every class is as large as the majority class."""
    balanced = sampling.oversample(Dataset(spark, data_dir).corpus("sms"), ["row_id"])
    return balanced.select("row_id", "copy_no", "label", "text")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mail corpus with a random 20% of rows assigned to the test set."""
    return sampling.hold_out(
        Dataset(spark, data_dir).corpus("mail").select("row_id", "label"), ["row_id"]
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the valid SMS messages to batches, reshuffling for each epoch."""
    return sampling.epoch_batches(
        get_valid_messages(Dataset(spark, data_dir).corpus("sms")), ["row_id"]
    )


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed, split and balance both corpora, then write the train and test sets and return their union."""
    data = Dataset(spark, data_dir)
    output_dir = new_work_dir(spark, "training-set")
    splits = prepare_training_set(
        data.both_corpora(), CORPUS_KEYS, output_dir, data.featurizer()
    )
    return splits["train"].unionByName(splits["test"])

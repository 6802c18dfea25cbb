"""Tests for label encoding, row indexing, train/test splitting, class balancing and batching."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsieve.operators.labels import factorize, get_valid_messages
from hamsieve.operators.ranking import with_sorted_index
from hamsieve.queries import sampling as queries
from hamsieve.queries.dataset import Dataset
from hamsieve.runtime import create_local_df


def labelled(spark, labels):
    return create_local_df(
        spark,
        [(i * 2**33 - 7, label) for i, label in enumerate(labels)],
        "id bigint, label string",
    )


@pytest.mark.parametrize("limit", [100, 2], ids=["broadcast", "joined"])
def test_labels_are_encoded_in_order_of_first_appearance(spark, limit):
    encoded_df = factorize(
        labelled(spark, ["spam", "ham", None, "spam", "", "Ham"]).repartition(3),
        "label",
        "id",
        limit,
    )
    assert [row.label_id for row in encoded_df.sort("id").collect()] == [
        0,
        1,
        -1,
        0,
        2,
        3,
    ]


def test_sorted_index_is_contiguous_with_skewed_keys(spark):
    df = (
        spark.range(5000)
        .select((F.col("id") % 3 == 0).alias("a"), (F.col("id") ** 4).alias("b"))
        .repartition(5)
    )
    positions = (
        with_sorted_index(df, ["a", "b"], "position").sort("a", "b").toPandas().position
    )
    assert positions.tolist() == list(range(5000))


def test_sampling_queries_preserve_expected_rows(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    originals_df = (
        queries.oversample(spark, awkward_dir).where("copy_no = 0").drop("copy_no")
    )
    assert sorted(originals_df.collect()) == sorted(
        data.corpus("sms").drop("corpus").dropna(subset="label").collect()
    )
    assert queries.train_test_split(
        spark, awkward_dir
    ).toPandas().split.value_counts().tolist() == [40, 10]
    assert (
        queries.epoch_batches(spark, awkward_dir).count()
        == 15 * get_valid_messages(data.corpus("sms")).count()
    )


def test_class_balancing_applies_only_to_train_split(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    examples_df = queries.balanced_training_set(spark, awkward_dir)
    columns = ["corpus", "row_id", "label_id", "embedding"]
    expected = (
        data.encoder.embed(get_valid_messages(data.both_corpora()))
        .select(columns)
        .collect()
    )
    train_pdf, test_pdf = (
        examples_df.where(F.col("split") == split).toPandas()
        for split in ("train", "test")
    )

    assert sorted(examples_df.select(columns).distinct().collect()) == sorted(expected)
    assert len(test_pdf) == math.ceil(len(expected) / 5) and not test_pdf.copy_no.any()
    assert train_pdf.label_id.mean() == 0.5
    assert train_pdf.merge(test_pdf, on=["corpus", "row_id"]).empty

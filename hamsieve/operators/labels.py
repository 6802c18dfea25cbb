"""Manually labeled data: schema normalization, label encoding and validation of training rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.defaults import LABELS, VECTOR_WIDTH
from hamsieve.functions.vectors import all_finite
from hamsieve.operators.joins import salted_left_join
from hamsieve.operators.ranking import with_sorted_index
from hamsieve.runtime import collect_if_small, truncate_lineage

# The label and text columns of each input layout. If a header matches both, the first takes precedence.
LAYOUTS = {"mail": ("label", "text"), "sms": ("v1", "v2")}

# The names of class 0 (negative) and class 1 (positive).
LabelNames = tuple[str, str]


def label_codes(labels: LabelNames = LABELS) -> dict[str, int]:
    if len(labels) != 2 or labels[0] == labels[1]:
        raise ValueError(f"two different label names are needed, not {labels}")
    return {label: code for code, label in enumerate(labels)}


def select_label_text(corpus_df: DataFrame, layout: str) -> DataFrame:
    """Normalize a corpus of either layout to the schema ``corpus, row_id, label, text``."""
    label_col, text_col = LAYOUTS[layout]
    return corpus_df.select(
        F.lit(layout).alias("corpus"),
        "row_id",
        F.col(label_col).alias("label"),
        F.col(text_col).alias("text"),
    )


def encode_label(labels: LabelNames = LABELS) -> Column:
    """Encode ``label`` as its index in ``labels``, or null if there is no exact match.

    Jobs use these fixed codes rather than ``factorize``, so an export that starts with spam can't
    invert the predictions.
    """
    return F.nullif(F.array_position(F.lit(list(labels)), F.col("label")), F.lit(0)) - 1


def factorize(
    df: DataFrame,
    label_col: str = "label",
    order_col: str = "row_id",
    max_broadcast_labels: int = 100_000,
) -> DataFrame:
    """Add ``label_id``: a zero-based index in order of first appearance by ``order_col``, or -1 for null.

    Low-cardinality labels are broadcast. High-cardinality labels are indexed on the cluster and joined
    with salting to handle skew.
    """
    first_seen_df = (
        df.where(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.min(order_col).alias("_first"))
    )
    collected_labels = collect_if_small(first_seen_df, max_broadcast_labels)
    if collected_labels is None:
        codes_df = with_sorted_index(
            truncate_lineage(first_seen_df), ["_first"], "label_id"
        )
        encoded_df = salted_left_join(df, codes_df, label_col, spread_by=order_col)
    else:
        indexed_labels = collected_labels.sort_by("_first").append_column(
            "label_id", [np.arange(len(collected_labels))]
        )
        encoded_df = df.join(
            F.broadcast(df.sparkSession.createDataFrame(indexed_labels)),
            label_col,
            "left",
        )
    return encoded_df.select(
        *df.columns, F.coalesce("label_id", F.lit(-1)).alias("label_id")
    )


def message_rejection_reason(labels: LabelNames = LABELS) -> Column:
    """Return the reason a message is excluded from training: ``bad_label``, ``no_text``, or null if valid."""
    return F.when(encode_label(labels).isNull(), "bad_label").when(
        F.col("text").isNull(), "no_text"
    )


def get_valid_messages(
    messages_df: DataFrame, labels: LabelNames = LABELS
) -> DataFrame:
    """Return messages with non-null text and a known label, adding the encoded ``label_id``."""
    valid_df = messages_df.where(
        F.col("label").isin(*labels) & F.col("text").isNotNull()
    )
    return valid_df.withColumn("label_id", encode_label(labels))


def get_invalid_messages(
    messages_df: DataFrame, labels: LabelNames = LABELS
) -> DataFrame:
    """Return the messages rejected by ``get_valid_messages``, with a ``reason``."""
    return messages_df.withColumn("reason", message_rejection_reason(labels)).where(
        F.col("reason").isNotNull()
    )


def validate_examples(
    examples_df: DataFrame, width: int = VECTOR_WIDTH, labels: LabelNames = LABELS
) -> DataFrame:
    """Cast ``embedding`` to 32-bit floats and add ``status``: the first failed check, or ``ok``."""
    status = (
        F.when(F.col("embedding").isNull(), "no_vector")
        .when(F.size("embedding") != width, "wrong_width")
        .when(~all_finite("embedding"), "not_finite")
        .when(encode_label(labels).isNull(), "bad_label")
        .otherwise("ok")
    )
    return examples_df.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    ).withColumn("status", status)


def get_valid_examples(
    examples_df: DataFrame, width: int = VECTOR_WIDTH, labels: LabelNames = LABELS
) -> DataFrame:
    """Return the precomputed embeddings that are valid for training, adding the encoded ``label_id``."""
    valid_df = validate_examples(examples_df, width, labels).where(
        F.col("status") == "ok"
    )
    return valid_df.drop("status").withColumn("label_id", encode_label(labels))


def get_invalid_examples(
    examples_df: DataFrame, width: int = VECTOR_WIDTH, labels: LabelNames = LABELS
) -> DataFrame:
    """Return the rows rejected by ``get_valid_examples``, with their ``status``."""
    return validate_examples(examples_df, width, labels).where(F.col("status") != "ok")

"""Classifier evaluation. Inputs contain the true ``label_id`` along with ``prediction`` or ``logits``.

Spam is the positive class. Ratios with a zero denominator are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.defaults import BATCH_SIZE, LOSS_SCALE
from hamsieve.functions.scores import cross_entropy, spam_probability
from hamsieve.operators.ranking import with_sorted_index
from hamsieve.runtime import truncate_lineage

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(weight: Column | int = 1) -> list[Column]:
    """Build the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates. Rows with a null label or prediction are ignored."""

    def count_cell(actual: int, predicted: int) -> Column:
        in_cell = (F.col("label_id") == actual) & (F.col("prediction") == predicted)
        return F.coalesce(F.sum(F.when(in_cell, weight)), F.lit(0))

    return [
        count_cell(*classes).alias(cell) for cell, classes in CONFUSION_CELLS.items()
    ]


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy_pct`` (rounded down), ``precision``, ``recall`` and ``f1`` to confusion matrix counts."""
    fp, fn, tp = F.col("fp"), F.col("fn"), F.col("tp")
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts_df.withColumns(
        {
            "accuracy_pct": F.expr("100 * (tn + tp) div nullif(tn + fp + fn + tp, 0)"),
            "precision": precision,
            "recall": recall,
            "f1": F.try_divide(2 * precision * recall, precision + recall),
        }
    )


def fill_missing_groups(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add a row of zeros for each group in ``groups_df`` that is missing from ``counts_df``."""
    aggs = (
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in groups_df.columns
    )
    return (
        counts_df.unionByName(groups_df, allowMissingColumns=True)
        .groupBy(groups_df.columns)
        .agg(*aggs)
        .fillna(0)
    )


def evaluate(
    scored_df: DataFrame,
    groups_df: DataFrame | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute confusion counts and metrics, overall or per group in ``groups_df``, including empty groups."""
    group_cols = [] if groups_df is None else groups_df.columns
    padded_df = (
        scored_df
        if groups_df is None
        else scored_df.unionByName(groups_df, allowMissingColumns=True)
    )
    return with_metrics(padded_df.groupBy(*group_cols).agg(*also, *confusion_counts()))


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return ``n_messages`` for each of the four combinations of ``label_id`` and ``prediction``."""
    cells = (
        F.struct(
            F.lit(actual).cast("long").alias("label_id"),
            F.lit(predicted).cast("long").alias("prediction"),
            F.col(cell).alias("n_messages"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return scored_df.agg(*confusion_counts()).select(F.inline(F.array(*cells)))


def get_misclassified(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given ``columns`` of the misclassified rows, with ``error_kind`` and ``loss``.

    Rows are selected with a generator expression. A filter would be pushed below the projection and make
    Spark run the classifier a second time.
    """
    error = F.struct(
        F.when(F.col("label_id") == 0, "false_positive")
        .otherwise("false_negative")
        .alias("error_kind"),
        cross_entropy(F.col("logits"), F.col("label_id")).alias("loss"),
    )
    return scored_df.select(
        *columns,
        F.inline(F.when(F.col("prediction") != F.col("label_id"), F.array(error))),
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics for each ``threshold_pct`` from 1 to 99.

    A message is predicted as spam when its probability exceeds the threshold. Messages are bucketed by the
    highest threshold they exceed, so only that small histogram is compared with every threshold.
    """
    probability = spam_probability(F.col("logits"))
    rounded_pct = F.rint(100 * probability).cast("int")
    highest_exceeded = F.when(probability > rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    histogram_df = scored_df.groupBy(
        "label_id", highest_exceeded.alias("passed")
    ).count()
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(99))).alias("threshold_pct")
    counts_df = (
        histogram_df.select("*", thresholds)
        .withColumn(
            "prediction", (F.col("passed") >= F.col("threshold_pct")).cast("int")
        )
        .groupBy("threshold_pct")
        .agg(*confusion_counts(weight=F.col("count")))
    )
    return with_metrics(
        fill_missing_groups(
            counts_df,
            scored_df.sparkSession.range(1, numPartitions=1).select(thresholds),
        )
    )


def compute_epoch_loss(
    scored_df: DataFrame, key: str, models_df: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute one epoch's cross-entropy for each ``model_name`` in ``models_df``, batching in ``key`` order.

    ``scored_df`` has one row per example and model. ``mean_loss`` is the mean over examples, and
    ``scaled_loss`` uses the same scale as the training loss. Only the losses are sorted, not the vectors.
    """
    losses_df = scored_df.select(
        key,
        "model_name",
        cross_entropy(F.col("logits"), F.col("label_id")).alias("loss"),
    )
    rows_per_batch = batch_size * models_df.count()
    batches_df = (
        with_sorted_index(truncate_lineage(losses_df), [key, "model_name"], "position")
        .groupBy("model_name", F.expr(f"position div {rows_per_batch:d}"))
        .agg(F.count("*").alias("size"), F.sum("loss").alias("loss"))
    )
    return (
        batches_df.unionByName(models_df, allowMissingColumns=True)
        .groupBy("model_name")
        .agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("n_examples"),
            F.count("size").alias("n_batches"),
            (F.sum("loss") / F.sum("size")).alias("mean_loss"),
            (F.sum(F.col("loss") / F.col("size")) / LOSS_SCALE).alias("scaled_loss"),
        )
    )

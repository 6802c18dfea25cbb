"""Evaluation and monitoring reports for saved classifiers, on labelled corpora and on the feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.functions.scores import margin
from hamsieve.operators.classifier import Classifier, score_with_each
from hamsieve.operators.cleaning import Cleaner
from hamsieve.operators.encoders import Encoder
from hamsieve.operators.evaluation import evaluate
from hamsieve.operators.features import Featurizer
from hamsieve.runtime import create_local_df, create_names_df
from hamsieve.sources.models import load_valid_checkpoints

MARGIN_PERCENTS = (1, 10, 25, 50, 75, 90, 99)

# The quantile sketch's rank error is at most a day's row count divided by this value.
_QUANTILE_ACCURACY = 2000

# Caps the broadcast size per pass, regardless of the number of checkpoints.
_MODELS_PER_PASS = 32


def compare_checkpoints(
    messages: DataFrame,
    corpora: Sequence[str],
    checkpoints: DataFrame,
    encoder: Encoder,
) -> DataFrame:
    """Evaluate every valid checkpoint on each corpus. ``messages`` has columns ``corpus, label_id, text``."""
    spark = messages.sparkSession
    vectors = encoder.embed(messages)
    scored_dfs = [
        create_local_df(
            spark,
            [],
            "model_name string, corpus string, label_id bigint, prediction bigint",
        )
    ]
    group_keys = []
    for classifiers in batched(load_valid_checkpoints(checkpoints), _MODELS_PER_PASS):
        scored_dfs.append(
            score_with_each(vectors, classifiers).select(scored_dfs[0].columns)
        )
        group_keys += [
            (classifier.name, corpus)
            for classifier in classifiers
            for corpus in corpora
        ]
    groups = create_local_df(spark, group_keys, "model_name string, corpus string")
    return evaluate(reduce(DataFrame.unionByName, scored_dfs), groups)


def compare_cleaners(
    messages: DataFrame,
    cleaners: Mapping[str, Cleaner],
    encoder: Encoder,
    classifier: Classifier,
) -> DataFrame:
    """Compute metrics per cleaner and count changed predictions, using the first cleaner as the baseline."""
    prediction_structs = []
    for index, (name, cleaner) in enumerate(cleaners.items()):
        scored = classifier.score(Featurizer(encoder, cleaner).transform(messages))
        prediction_col = f"prediction_{index}"
        messages = scored.select(
            *messages.columns, F.col("prediction").alias(prediction_col)
        )
        prediction_structs.append(
            F.struct(
                F.lit(name).alias("cleaning"), F.col(prediction_col).alias("prediction")
            )
        )
    unpivoted = messages.select(
        "label_id", "prediction_0", F.inline(F.array(*prediction_structs))
    )
    n_changed = F.count_if(F.col("prediction") != F.col("prediction_0")).alias(
        "n_changed"
    )
    groups = create_names_df(messages.sparkSession, "cleaning", cleaners)
    return evaluate(unpivoted, groups, also=[n_changed])


def spam_rates_by_sender(scored_feed: DataFrame) -> DataFrame:
    """Compute delivery, distinct message and spam counts, and the spam rate, per ``sender``.

    Spark computes the distinct count by first grouping on sender and message ID, so a high-volume
    sender such as a bulk gateway does not cause skew.
    """
    totals = scored_feed.groupBy("sender").agg(
        F.count("*").alias("n_deliveries"),
        F.count_distinct("msg_id").alias("n_messages"),
        F.count_if(F.col("prediction") == 1).alias("n_spam"),
    )
    return totals.withColumn("spam_share", F.col("n_spam") / F.col("n_deliveries"))


def daily_margin_quantiles(
    scored_feed: DataFrame, percentiles: Sequence[int] = MARGIN_PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of the classifier's margin per received date; a shift may indicate drift."""
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = scored_feed.groupBy(
        F.to_date("received_at").alias("received_day")
    ).agg(
        F.count("*").alias("n_scored"),
        F.percentile_approx(
            margin(F.col("logits")), probabilities, _QUANTILE_ACCURACY
        ).alias("margin"),
    )
    exploded_percentiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "margin")
    )
    quantiles = daily_stats.select("received_day", "n_scored", exploded_percentiles)
    return quantiles.select("received_day", "pct", "n_scored", "margin")

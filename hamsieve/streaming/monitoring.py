"""Streaming metrics for the classifier and the message feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.defaults import LABELS
from hamsieve.operators.classifier import score_with_each
from hamsieve.operators.evaluation import (
    confusion_counts,
    with_metrics,
    fill_missing_groups,
)
from hamsieve.operators.features import Featurizer
from hamsieve.operators.labels import LabelNames, encode_label
from hamsieve.runtime import create_local_df, create_names_df
from hamsieve.sources.models import ModelSource
from hamsieve.streaming.micro_batches import TriggerConfig, run_batches, stream_table
from hamsieve.streaming.sinks import OverwriteTable, UpsertTable

_COUNTS_SCHEMA = (
    "model_name string, n_skipped bigint, tn bigint, fp bigint, fn bigint, tp bigint"
)
_METRICS_SCHEMA = (
    f"{_COUNTS_SCHEMA}, accuracy_pct bigint, precision double, recall double, f1 double"
)
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, n_messages bigint, n_spam bigint"


def track_metrics(
    spark: SparkSession,
    examples_location: str,
    models: Sequence[ModelSource],
    output_location: str,
    trigger: TriggerConfig = TriggerConfig(),
    labels: LabelNames = LABELS,
) -> DataFrame:
    """Maintain cumulative confusion counts and metrics per model over a stream of labelled vectors.

    The counts are held in streaming state. Invalid vectors and unknown labels count as ``n_skipped``.
    """
    classifiers = [model.load(spark, labels=labels) for model in models]
    model_names_df = create_names_df(
        spark, "model_name", (classifier.name for classifier in classifiers)
    )
    metrics_table = OverwriteTable(spark, output_location, _METRICS_SCHEMA)

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        metrics_table.add(
            with_metrics(fill_missing_groups(counts, model_names_df)), batch_id
        )

    examples_df = stream_table(spark, examples_location, "sentence_vectors", trigger)
    scored_df = score_with_each(
        examples_df.select(encode_label(labels).alias("label_id"), "embedding"),
        classifiers,
    )
    n_skipped = F.count_if(
        F.col("label_id").isNull() | F.col("prediction").isNull()
    ).alias("n_skipped")
    running_counts_df = scored_df.groupBy("model_name").agg(
        n_skipped, *confusion_counts()
    )
    run_batches(
        running_counts_df,
        process_batch,
        output_location,
        trigger,
        output_mode="complete",
    )
    if not metrics_table.batch_count():
        return with_metrics(
            fill_missing_groups(
                create_local_df(spark, [], _COUNTS_SCHEMA), model_names_df
            )
        )
    return metrics_table.read()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in ("n_messages", "n_spam"))
    )


def read_hourly_spam_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return hourly spam rates from the counts that ``track_hourly_spam_rate`` has written to ``location``."""
    hourly_df = UpsertTable(
        spark, location, _HOURLY_COUNTS_SCHEMA, _sum_hourly_counts
    ).read()
    return hourly_df.withColumn("spam_share", F.col("n_spam") / F.col("n_messages"))


def track_hourly_spam_rate(
    spark: SparkSession,
    feed_location: str,
    model: ModelSource,
    output_location: str,
    featurizer: Featurizer,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the hourly spam rate by send time, deduplicating on ``msg_id``, ``sent_at`` and ``text``.

    Late messages are always counted, so there is no watermark, and the state store holds a fixed-size
    key per message on disk. Streaming deduplication has no map-side step, so each Arrow batch is
    deduplicated first; otherwise all copies of a hot key would be shuffled to a single task.
    """
    classifier = model.load(spark, featurizer)
    hourly_table = UpsertTable(
        spark, output_location, _HOURLY_COUNTS_SCHEMA, _sum_hourly_counts
    )
    deliveries_df = stream_table(spark, feed_location, "message_feed", trigger).select(
        "msg_id", "sent_at", "text"
    )
    deduplicated_df = (
        deliveries_df.dropna()
        .mapInArrow(_deduplicate_within_batches, deliveries_df.schema)
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .dropDuplicates(["msg_id", "sent_at", "digest"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.select(
            F.window("sent_at", "1 hour")["start"].alias("hour_start"), "text"
        )
        scored_df = classifier.score(featurizer.transform(windowed_df))
        hourly_table.add(
            scored_df.withColumns(
                {"n_messages": F.lit(1), "n_spam": F.col("prediction")}
            ),
            batch_id,
        )

    run_batches(
        deduplicated_df, process_batch, output_location, trigger, state_on_disk=True
    )
    return read_hourly_spam_rates(spark, output_location)

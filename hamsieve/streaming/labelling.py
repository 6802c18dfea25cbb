"""Streaming jobs that vectorize messages for clustering and assign cluster labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsieve import storage
from hamsieve.operators.features import Featurizer
from hamsieve.operators.labels import select_label_text
from hamsieve.runtime import repartition_if_small
from hamsieve.sources.clusters import load_clusters, save_clusters
from hamsieve.streaming.micro_batches import TriggerConfig, run_batches, stream_table
from hamsieve.streaming.sinks import AppendTable

_VECTORS_SCHEMA = "row_id bigint, label string, cleaned string, embedding array<float>"
_LABELS_SCHEMA = "msg_id bigint, received_at timestamp_ntz, cluster int, type int"


def vectorize_corpus(
    spark: SparkSession,
    corpus_location: str,
    layout: str,
    output_location: str,
    featurizer: Featurizer,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each incoming labelled message to the output with its cleaned text and embedding."""
    sink = AppendTable(spark, output_location, _VECTORS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.add(featurizer.transform(repartition_if_small(batch_df)), batch_id)

    messages_df = select_label_text(
        stream_table(spark, corpus_location, f"{layout}_corpus", trigger_config), layout
    )
    run_batches(messages_df, process_batch, output_location, trigger_config)
    return sink.read()


def label_feed(
    spark: SparkSession,
    feed_location: str,
    clusters_location: str,
    output_location: str,
    featurizer: Featurizer,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the nearest saved cluster and its type for each feed record; both are null if nothing was encoded.

    The first run snapshots the clusters next to the checkpoint. Restarts reuse the snapshot, so cluster ids
    stay consistent across the output even if newer clusters are saved in the meantime.
    """
    snapshot_location = f"{output_location}/_clusters"
    if not storage.get_max_partition_value(spark, snapshot_location, "version"):
        save_clusters(spark, load_clusters(spark, clusters_location), snapshot_location)
    clustering = load_clusters(spark, snapshot_location)
    sink = AppendTable(spark, output_location, _LABELS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.add(
            clustering.assign(
                featurizer.transform(repartition_if_small(batch_df)), skip_zero=True
            ),
            batch_id,
        )

    feed_df = stream_table(spark, feed_location, "message_feed", trigger_config).select(
        "msg_id", "received_at", "text"
    )
    run_batches(feed_df, process_batch, output_location, trigger_config)
    return sink.read()

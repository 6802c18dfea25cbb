"""Save and load cluster centroids to label new messages without reclustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsieve import storage
from hamsieve.operators.kmeans import CLUSTERS_SCHEMA, Clustering


def save_clusters(
    spark: SparkSession, clustering: Clustering, location: str
) -> DataFrame:
    """Publish centroids, cluster sizes and the modal cluster as the next version, and return the stored table."""
    tables = {"clusters": clustering.to_table(spark).coalesce(1)}
    return storage.publish_tables(
        location, tables, {"modal_cluster": clustering.modal_cluster}
    )["clusters"]


def load_clusters(spark: SparkSession, location: str) -> Clustering:
    clusters_dir = f"{storage.get_current_version_path(spark, location)}/clusters"
    return Clustering.from_table(
        spark.read.schema(CLUSTERS_SCHEMA).parquet(clusters_dir)
    )

"""Streaming queries, each run until all available data in its input table is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsieve.operators import kmeans
from hamsieve.queries import sql_fragments as sql
from hamsieve.queries.dataset import FEED_MODEL, FILE_MODEL, Dataset
from hamsieve.runtime import new_work_dir
from hamsieve.sources.clusters import save_clusters
from hamsieve.streaming import labelling, monitoring, scoring


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spam verdict for every delivery in the message feed."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model(FEED_MODEL)
    output_dir = new_work_dir(spark, "feed-verdicts")
    return scoring.score_feed(
        spark, dataset.path("message_feed"), model, output_dir, dataset.featurizer()
    )


FEED_VERDICTS_SQL = f"""WITH {sql.text_scores("message_feed", "'rev2'")}
SELECT msg_id, received_at, prediction, ['This is not a spam', 'This is a spam'][prediction + 1] AS verdict
FROM message_feed LEFT JOIN scores USING (text)"""


def score_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict counts for each message file."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model(FILE_MODEL)
    output_dir = new_work_dir(spark, "file-verdicts")
    return scoring.score_file_stream(
        spark, dataset.path("text_files"), model, output_dir, dataset.featurizer()
    )


FILE_COUNTS_SQL = f"""WITH {sql.LINES}, {sql.text_scores("lines", "'rev1'")}
SELECT file_id, file_name, count(line_no) AS n_lines,
    count(*) FILTER (prediction = 1) AS n_spam, count(*) FILTER (prediction = 0) AS n_not_spam
FROM text_files LEFT JOIN lines USING (file_id) LEFT JOIN scores USING (text) GROUP BY ALL"""


def stream_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running metrics for both released classifiers on the precomputed vectors."""
    dataset = Dataset(spark, data_dir)
    models = [dataset.model(FILE_MODEL), dataset.model(FEED_MODEL)]
    output_dir = new_work_dir(spark, "running-metrics")
    return monitoring.track_metrics(
        spark, dataset.path("sentence_vectors"), models, output_dir
    )


VECTOR_METRICS_SQL = f"""WITH {sql.EXAMPLES}, {sql.example_scores("examples", "'rev1', 'rev2'")}, counts AS (
    SELECT model_name, (SELECT count(*) FROM sentence_vectors) - count(example_id) AS n_skipped,
        {sql.CONFUSION_COUNTS}
    FROM (SELECT unnest(['rev1', 'rev2']) AS model_name)
    LEFT JOIN (SELECT * FROM examples JOIN scores USING (example_id)) USING (model_name) GROUP BY model_name)
SELECT *, {sql.METRICS} FROM counts"""


def stream_spam_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's hourly spam rate, using ``sent_at`` as the event time."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model(FEED_MODEL)
    output_dir = new_work_dir(spark, "hourly-spam")
    return monitoring.track_hourly_spam_rate(
        spark, dataset.path("message_feed"), model, output_dir, dataset.featurizer()
    )


HOURLY_SPAM_SQL = f"""WITH {sql.text_scores("message_feed", "'rev2'")}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages, sum(prediction)::BIGINT AS n_spam,
    n_spam / n_messages AS spam_share
FROM (SELECT DISTINCT msg_id, sent_at, text FROM message_feed WHERE sent_at IS NOT NULL)
JOIN scores USING (text) GROUP BY hour_start"""


def stream_lemma_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize and embed SMS messages as they arrive."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_work_dir(spark, "lemma-vectors")
    return labelling.vectorize_corpus(
        spark,
        dataset.path("sms_corpus"),
        "sms",
        output_dir,
        dataset.featurizer("lemmas"),
    )


LEMMA_VECTORS_SQL = f"""WITH sms AS (SELECT row_id, v1 AS label, v2 AS text FROM sms_corpus),
{sql.lemmatize("lemmas", "sms")}, {sql.text_vectors("lemmas")}
SELECT row_id, label, text AS cleaned, embedding FROM lemmas LEFT JOIN text_vectors USING (text)"""


def stream_pseudo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save fixed-initialization k-means on the precomputed vectors, then label the feed by nearest centroid."""
    dataset = Dataset(spark, data_dir)
    clusters_dir = new_work_dir(spark, "clusters")
    output_dir = new_work_dir(spark, "feed-labels")
    save_clusters(spark, kmeans.fixed_start(dataset.vectors()), clusters_dir)
    return labelling.label_feed(
        spark,
        dataset.path("message_feed"),
        clusters_dir,
        output_dir,
        dataset.featurizer("lemmas"),
    )

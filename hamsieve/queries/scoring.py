"""Scoring vectors, message files and the stored feed with the released classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.functions import scores
from hamsieve.plans import reports, scoring
from hamsieve.queries import sql_fragments as sql
from hamsieve.queries.dataset import FEED_MODEL, FILE_MODEL, Dataset
from hamsieve.runtime import new_work_dir
from hamsieve.sources.verdict_text import read_manifest, read_verdict_text

MANIFEST_TIMESTAMP = "20250317_080000"


def mlp_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both logits and the predicted class for each input vector, or nulls if the vector is invalid."""
    data = Dataset(spark, data_dir)
    scored = data.classifier(FILE_MODEL).score(data.table("sentence_vectors"))
    return scored.selectExpr(
        "example_id", "logits[0] AS logit_0", "logits[1] AS logit_1", "prediction"
    )


VECTOR_LOGITS_SQL = f"""WITH complete AS (SELECT * FROM sentence_vectors WHERE {sql.IS_VALID_EMBEDDING}),
{sql.example_scores("complete", "'rev1'")}
SELECT example_id, logit_0, logit_1, prediction FROM sentence_vectors LEFT JOIN scores USING (example_id)"""


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's ground-truth label and prediction. The prediction is null if the text is null."""
    data = Dataset(spark, data_dir)
    return data.score(data.corpus("mail"), FILE_MODEL).select(
        "row_id", "label", "prediction"
    )


MAIL_PREDICTIONS_SQL = f"""WITH {sql.text_scores("mail_corpus", "'rev1'")}
SELECT row_id, label, prediction FROM mail_corpus LEFT JOIN scores USING (text)"""


def verdict_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each SMS message's verdict as both an output file line and a feed notice."""
    data = Dataset(spark, data_dir)
    prediction = F.col("prediction")
    return data.score(data.corpus("sms"), FEED_MODEL).select(
        "row_id",
        scores.format_verdict_line(prediction, F.col("text")).alias("line"),
        scores.verdict(prediction, scores.FEED_VERDICT_LABELS).alias("notice"),
    )


_VERDICT_LINE_EXPR = "['not spam, ', 'spam, '][prediction + 1] || text"

VERDICT_FORMATS_SQL = f"""WITH sms AS (SELECT row_id, v2 AS text FROM sms_corpus),
{sql.text_scores("sms", "'rev2'")}
SELECT row_id, {_VERDICT_LINE_EXPR} AS line, ['This is not a spam', 'This is a spam'][prediction + 1] AS notice
FROM sms LEFT JOIN scores USING (text)"""


def _score_files(data: Dataset, timestamp: str | None) -> str:
    model = data.model(FILE_MODEL)
    output_dir = new_work_dir(data.spark, "verdicts")
    return scoring.score_files(
        data.spark,
        data.path("text_files"),
        model,
        output_dir,
        data.featurizer(),
        timestamp,
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all message files, write the verdicts as text, and read the output lines back."""
    return read_verdict_text(spark, _score_files(Dataset(spark, data_dir), None)).drop(
        "text"
    )


VERDICT_LINES_SQL = f"""WITH {sql.LINES}, {sql.text_scores("lines", "'rev1'")}
SELECT file_id, line_no, prediction, {_VERDICT_LINE_EXPR} AS line FROM lines JOIN scores USING (text)"""


def verdict_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the verdicts as text with a fixed timestamp, and return the per-file output manifest."""
    return read_manifest(
        spark, _score_files(Dataset(spark, data_dir), MANIFEST_TIMESTAMP)
    )


VERDICT_MANIFEST_SQL = f"""WITH outputs AS (
    SELECT file_id, count(line) AS n_lines,
        coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '') AS content
    FROM text_files LEFT JOIN ({VERDICT_LINES_SQL}) USING (file_id) GROUP BY file_id)
SELECT file_id, 'output_{MANIFEST_TIMESTAMP}' AS output_name, n_lines, strlen(content) AS n_bytes,
    sha256(content) AS sha256
FROM outputs"""


def rescore_new_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the old model's feed verdicts, overwrite them with the new model's, and report the changes."""
    data = Dataset(spark, data_dir)
    table_path = new_work_dir(spark, "daily-verdicts")
    scoring.store_verdicts(
        data.table("message_feed"),
        data.model(FILE_MODEL),
        table_path,
        data.featurizer(),
    )
    return scoring.rescore(spark, table_path, data.model(FEED_MODEL), data.featurizer())


DAILY_VERDICT_CHANGES_SQL = f"""WITH {sql.text_scores("message_feed", "'rev1', 'rev2'")}, both_models AS (
    SELECT text, max(prediction) FILTER (model_name = 'rev1') AS was,
        max(prediction) FILTER (model_name = 'rev2') AS becomes
    FROM scores GROUP BY text)
SELECT received_at::DATE AS received_day, count(*) AS n_scored,
    count(*) FILTER (was = 1) AS old_spam, count(*) FILTER (becomes = 1) AS new_spam,
    count(*) FILTER (was < becomes) AS to_spam, count(*) FILTER (was > becomes) AS to_ham
FROM message_feed JOIN both_models USING (text) GROUP BY ALL"""


def sender_spam_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery count, distinct message count and spam rate per sender."""
    data = Dataset(spark, data_dir)
    feed = data.table("message_feed").where(
        F.col("sender").isNotNull() & F.col("text").isNotNull()
    )
    return reports.spam_rates_by_sender(data.score(feed, FEED_MODEL))


SENDER_SPAM_RATES_SQL = f"""WITH {sql.text_scores("message_feed", "'rev2'")}
SELECT sender, count(*) AS n_deliveries, count(DISTINCT msg_id) AS n_messages,
    sum(prediction)::BIGINT AS n_spam, n_spam / n_deliveries AS spam_share
FROM message_feed JOIN scores USING (text) WHERE sender IS NOT NULL GROUP BY sender"""


def score_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of the feed classifier's margin."""
    data = Dataset(spark, data_dir)
    feed = data.table("message_feed").where(F.col("text").isNotNull())
    return reports.daily_margin_quantiles(data.score(feed, FEED_MODEL))

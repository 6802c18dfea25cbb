"""Evaluating the saved classifiers against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsieve.operators import evaluation
from hamsieve.operators.classifier import score_with_each
from hamsieve.operators.cleaning import PRESETS
from hamsieve.operators.labels import LAYOUTS, get_valid_examples, get_valid_messages
from hamsieve.plans import reports
from hamsieve.queries import sql_fragments as sql
from hamsieve.queries.dataset import FEED_MODEL, FILE_MODEL, Dataset
from hamsieve.queries.models import VALID_CHECKPOINT_NAMES_SQL
from hamsieve.runtime import create_names_df, repartition_if_small


def _score_mail_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return data.score(get_valid_messages(data.corpus("mail")), FILE_MODEL)


_MAIL_CONFUSION_CTES = f"""{sql.LABELLED}, mail AS (SELECT * FROM labelled WHERE corpus = 'mail'),
{sql.text_scores("mail", "'rev1'")}, counts AS (SELECT {sql.CONFUSION_COUNTS} FROM mail JOIN scores USING (text))"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file classifier's confusion matrix on the mail corpus."""
    return evaluation.confusion_matrix(_score_mail_corpus(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""WITH {_MAIL_CONFUSION_CTES}
SELECT unnest([0, 0, 1, 1])::BIGINT AS label_id, unnest([0, 1, 0, 1])::BIGINT AS prediction,
    unnest([tn, fp, fn, tp]) AS n_messages
FROM counts"""


def accuracy_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file classifier's accuracy on the mail corpus as an integer percentage."""
    metrics = evaluation.evaluate(_score_mail_corpus(spark, data_dir))
    return metrics.selectExpr(
        "tn + fp + fn + tp AS n_messages", "tn + tp AS n_correct", "accuracy_pct"
    )


ACCURACY_SQL = f"""WITH {_MAIL_CONFUSION_CTES}
SELECT tn + fp + fn + tp AS n_messages, tn + tp AS n_correct, accuracy_pct
FROM (SELECT *, {sql.METRICS} FROM counts)"""


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file classifier's precision, recall and F1 on the mail corpus."""
    return evaluation.evaluate(_score_mail_corpus(spark, data_dir)).select(
        "precision", "recall", "f1"
    )


PRECISION_RECALL_SQL = f"""WITH {_MAIL_CONFUSION_CTES}
SELECT "precision", recall, f1 FROM (SELECT {sql.METRICS} FROM counts)"""


def evaluate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every valid checkpoint on each corpus."""
    data = Dataset(spark, data_dir)
    messages = repartition_if_small(get_valid_messages(data.both_corpora()))
    return reports.compare_checkpoints(
        messages, list(LAYOUTS), data.table("model_weights"), data.encoder
    )


CHECKPOINT_METRICS_SQL = f"""WITH {sql.LABELLED}, usable AS ({VALID_CHECKPOINT_NAMES_SQL}),
{sql.text_scores("labelled", "SELECT model_name FROM usable")}, counts AS (
    SELECT model_name, corpus, {sql.CONFUSION_COUNTS}
    FROM (SELECT model_name, unnest(['mail', 'sms']) AS corpus FROM usable)
    LEFT JOIN (SELECT * FROM labelled JOIN scores USING (text)) USING (model_name, corpus) GROUP BY ALL)
SELECT *, {sql.METRICS} FROM counts"""


def misclassified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from both corpora that the feed classifier misclassifies."""
    data = Dataset(spark, data_dir)
    scored = data.score(get_valid_messages(data.both_corpora()), FEED_MODEL)
    return evaluation.get_misclassified(scored, ["corpus", "row_id", "text"])


MISCLASSIFIED_SQL = f"""WITH {sql.LABELLED}, {sql.text_scores("labelled", "'rev2'")}
SELECT corpus, row_id, text, if(label_id = 0, 'false_positive', 'false_negative') AS error_kind,
    {sql.LOSS} AS loss
FROM labelled JOIN scores USING (text) WHERE prediction <> label_id"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feed classifier on the SMS corpus at each decision threshold from 1% to 99%."""
    data = Dataset(spark, data_dir)
    return evaluation.threshold_sweep(
        data.score(get_valid_messages(data.corpus("sms")), FEED_MODEL)
    )


_LABELLED_SMS_CTES = (
    f"{sql.LABELLED}, sms AS (SELECT * FROM labelled WHERE corpus = 'sms')"
)

THRESHOLD_METRICS_SQL = f"""WITH {_LABELLED_SMS_CTES}, {sql.text_scores("sms", "'rev2'")}, flagged AS (
    SELECT threshold_pct, label_id, (1 / (1 + exp(logit_0 - logit_1)) > threshold_pct / 100)::INT AS prediction
    FROM (SELECT unnest(range(1, 100))::INT AS threshold_pct)
    LEFT JOIN (SELECT label_id, logit_0, logit_1 FROM sms JOIN scores USING (text)) ON true)
SELECT *, {sql.METRICS} FROM (SELECT threshold_pct, {sql.CONFUSION_COUNTS} FROM flagged GROUP BY ALL)"""


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the feed classifier on the SMS corpus with no cleaning, lemmatization only and full cleaning."""
    data = Dataset(spark, data_dir)
    cleaners = {
        name: data.cleaner(PRESETS[name]) for name in ("none", "lemmas", "full")
    }
    messages = repartition_if_small(get_valid_messages(data.corpus("sms")))
    return reports.compare_cleaners(
        messages, cleaners, data.encoder, data.classifier(FEED_MODEL)
    )


CLEANING_METRICS_SQL = f"""WITH {_LABELLED_SMS_CTES}, {sql.lemmatize("lemmas", "sms")},
{sql.clean_text("clean", "sms")}, treated AS (
    SELECT 'none' AS cleaning, * FROM sms
    UNION ALL SELECT 'lemmas', * FROM lemmas
    UNION ALL SELECT 'full', * FROM clean
), {sql.text_scores("treated", "'rev2'")}, compared AS (
    SELECT cleaning, label_id, prediction,
        max(prediction) FILTER (cleaning = 'none') OVER (PARTITION BY row_id) AS untreated
    FROM treated JOIN scores USING (text)
), counts AS (
    SELECT cleaning, count(*) FILTER (prediction <> untreated) AS n_changed, {sql.CONFUSION_COUNTS}
    FROM (SELECT unnest(['none', 'lemmas', 'full']) AS cleaning)
    LEFT JOIN compared USING (cleaning) GROUP BY ALL)
SELECT *, {sql.METRICS} FROM counts"""


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each released classifier's cross-entropy loss over one unshuffled epoch of the input vectors."""
    data = Dataset(spark, data_dir)
    model_names = (FILE_MODEL, FEED_MODEL)
    scored = score_with_each(
        get_valid_examples(data.table("sentence_vectors")),
        list(map(data.classifier, model_names)),
    )
    return evaluation.compute_epoch_loss(
        scored, "example_id", create_names_df(spark, "model_name", model_names)
    )


EPOCH_LOSS_SQL = f"""WITH {sql.EXAMPLES}, {sql.example_scores("examples", "'rev1', 'rev2'")}, losses AS (
    SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY example_id) - 1) // 32 AS batch_id,
        {sql.LOSS} AS loss
    FROM examples JOIN scores USING (example_id)
), batches AS (SELECT model_name, batch_id, count(*) AS n, avg(loss) AS loss FROM losses GROUP BY ALL)
SELECT model_name, coalesce(sum(n), 0)::BIGINT AS n_examples, count(batch_id) AS n_batches,
    sum(n * loss) / sum(n) AS mean_loss, sum(loss) / 2000 AS scaled_loss
FROM (SELECT unnest(['rev1', 'rev2']) AS model_name) LEFT JOIN batches USING (model_name) GROUP BY ALL"""

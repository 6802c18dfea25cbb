"""Streaming jobs that score messages and message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.functions.scores import FEED_VERDICT_LABELS, verdict, format_verdict_line
from hamsieve.operators.features import Featurizer
from hamsieve.runtime import create_local_df, repartition_if_small
from hamsieve.sources import raw_files
from hamsieve.sources.models import ModelSource
from hamsieve.sources.tables import is_table
from hamsieve.sources.text_files import deal_lines, lines_of, read_raw_lines
from hamsieve.streaming.micro_batches import TriggerConfig, run_batches, stream_table
from hamsieve.streaming.sinks import AppendTable, UpsertTable

_VERDICTS_SCHEMA = (
    "msg_id bigint, received_at timestamp_ntz, prediction bigint, verdict string"
)
_LATEST_VERDICTS_SCHEMA = "msg_id bigint, received_at timestamp_ntz, text string, prediction bigint, deliveries bigint"
_BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINES_SCHEMA = "file_id bigint, line_no bigint, text string"
_VERDICT_LINES_SCHEMA = "file_id bigint, line_no bigint, prediction bigint, line string"
_FILE_COUNTS_SCHEMA = (
    "file_id bigint, file_name string, n_lines bigint, n_spam bigint, n_not_spam bigint"
)


def score_feed(
    spark: SparkSession,
    feed_location: str,
    model: ModelSource,
    output_location: str,
    featurizer: Featurizer,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a verdict for every delivery, including duplicate and late ones. Null text gets a null verdict."""
    classifier = model.load(spark, featurizer)
    verdicts_table = AppendTable(spark, output_location, _VERDICTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.score(
            featurizer.transform(repartition_if_small(batch_df))
        )
        verdicts_table.add(
            scored_df.withColumn(
                "verdict", verdict(F.col("prediction"), FEED_VERDICT_LABELS)
            ),
            batch_id,
        )

    feed_df = stream_table(spark, feed_location, "message_feed", trigger).select(
        "msg_id", "received_at", "text"
    )
    run_batches(feed_df, process_batch, output_location, trigger)
    return verdicts_table.read()


def _get_latest_per_message(verdicts: DataFrame) -> DataFrame:
    latest = F.max(F.struct("received_at", "text", "prediction")).alias("latest")
    merged_df = verdicts.groupBy("msg_id").agg(
        latest, F.sum("deliveries").alias("deliveries")
    )
    return merged_df.select("msg_id", "latest.*", "deliveries")


def get_verdicts_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the table that ``upsert_verdicts`` maintains at ``location``. Any process may ``read`` it."""
    return UpsertTable(
        spark, location, _LATEST_VERDICTS_SCHEMA, _get_latest_per_message
    )


def upsert_verdicts(
    spark: SparkSession,
    feed_location: str,
    model: ModelSource,
    output_location: str,
    featurizer: Featurizer,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the verdict for each message's latest delivery, along with its delivery count.

    Ties on ``received_at`` are broken by the greatest text, so the result is independent of read order.
    """
    classifier = model.load(spark, featurizer)
    verdicts_table = get_verdicts_table(spark, output_location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = classifier.score(
            featurizer.transform(repartition_if_small(batch_df))
        )
        verdicts_table.add(
            scored_df.withColumn("deliveries", F.lit(1).cast("long")), batch_id
        )

    feed_df = stream_table(spark, feed_location, "message_feed", trigger).select(
        "msg_id", "received_at", "text"
    )
    run_batches(feed_df, process_batch, output_location, trigger)
    return verdicts_table.read()


def _stream_input_files(
    spark: SparkSession, location: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream a table of whole files, or only the metadata of raw files, whose content may not fit in a row."""
    if is_table(location):
        return stream_table(spark, location, "text_files", trigger)
    files_df = trigger.limit(spark.readStream).load(
        location, "binaryFile", _BINARY_FILES_SCHEMA
    )
    return files_df.select(*raw_files.file_identity(), "path")


def _read_raw_batch(
    batch_df: DataFrame, location: str, counts_table: AppendTable
) -> tuple[DataFrame, DataFrame]:
    """Return the file metadata and the lines for a micro-batch of raw files.

    An empty file triggers a batch but produces no row, so ``location`` is scanned for empty files
    that are not yet in ``counts_table``.
    """
    spark = batch_df.sparkSession
    # Spark duplicates the files in a batch if one of their names looks like a glob pattern.
    file_rows = batch_df.distinct().collect()
    empty_files_df = raw_files.empty_files(raw_files.scan_files(spark, location))
    unprocessed_df = empty_files_df.join(counts_table.read(), "file_id", "left_anti")
    files_df = create_local_df(
        spark, (row[:2] for row in file_rows), "file_id bigint, file_name string"
    ).unionByName(unprocessed_df)
    paths = [raw_files.literal_path(row.path) for row in file_rows]
    return files_df, (
        read_raw_lines(spark, paths)
        if paths
        else create_local_df(spark, [], _LINES_SCHEMA)
    )


def score_file_stream(
    spark: SparkSession,
    input_location: str,
    model: ModelSource,
    output_location: str,
    featurizer: Featurizer,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each new message file once, append to the ``lines`` and ``tallies`` tables, and return ``tallies``."""
    classifier = model.load(spark, featurizer)
    lines_table = AppendTable(spark, f"{output_location}/lines", _VERDICT_LINES_SCHEMA)
    counts_table = AppendTable(spark, f"{output_location}/tallies", _FILE_COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_table_input = is_table(input_location)
        files_df, messages_df = (
            (batch_df, lines_of(batch_df))
            if is_table_input
            else _read_raw_batch(batch_df, input_location, counts_table)
        )
        scored_df = classifier.score(featurizer.transform(deal_lines(messages_df)))
        lines_table.add(
            scored_df.withColumn(
                "line", format_verdict_line(F.col("prediction"), F.col("text"))
            ),
            batch_id,
        )
        combined_df = files_df.unionByName(
            lines_table.read_batch(batch_id), allowMissingColumns=True
        )
        file_counts_df = combined_df.groupBy("file_id").agg(
            F.max("file_name").alias("file_name"),
            F.count("line_no").alias("n_lines"),
            F.count_if(F.col("prediction") == 1).alias("n_spam"),
            F.count_if(F.col("prediction") == 0).alias("n_not_spam"),
        )
        counts_table.add(file_counts_df, batch_id)

    run_batches(
        _stream_input_files(spark, input_location, trigger),
        process_batch,
        output_location,
        trigger,
    )
    return counts_table.read()

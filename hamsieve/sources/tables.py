"""Schemas and readers for the Parquet input tables. Columns not declared in a schema are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsieve.operators.classifier import WEIGHTS_SCHEMA

SCHEMAS = {
    "message_feed": "msg_id bigint, sender string, sent_at timestamp_ntz, received_at timestamp_ntz, text string",
    "csv_files": "file_id bigint, file_name string, file_bytes binary",
    "text_files": "file_id bigint, file_name string, file_text string",
    "mail_corpus": "row_id bigint, label string, text string",
    "sms_corpus": "row_id bigint, v1 string, v2 string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "transformer_files": "file_name string, file_bytes binary",
    "sentence_vectors": "example_id bigint, label string, embedding array<float>",
    "encoder_tokens": "token string, token_vector array<float>",
    "model_weights": WEIGHTS_SCHEMA,
    "stop_words": "word string",
    "abbreviations": "word string",
    "noun_lexicon": "lemma string",
    "noun_exceptions": "word_form string, lemma string",
}


def read_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``location`` using the schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def is_table(location: str) -> bool:
    """Return whether ``location`` is a Parquet table of file contents rather than raw files, based on its suffix."""
    return location.rstrip("/").endswith(".parquet")

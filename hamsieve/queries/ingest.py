"""Ingesting, validating and exporting labelled data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve import storage
from hamsieve.functions.vectors import is_valid_vector
from hamsieve.operators import labels
from hamsieve.queries import sql_fragments as sql
from hamsieve.queries.dataset import Dataset
from hamsieve.runtime import truncate_lineage, repartition_if_small, new_work_dir
from hamsieve.sources import csv_files, vector_csv
from hamsieve.sources.text_files import lines_of


def csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed records from all CSV exports, and quarantine malformed files and records."""
    parsed = truncate_lineage(
        csv_files.read_exports(spark, Dataset(spark, data_dir).path("csv_files"))
    )
    tables = {
        "messages": csv_files.accepted_records(parsed),
        "quarantine": csv_files.faulty_input(parsed),
    }
    return storage.publish_tables(new_work_dir(spark, "messages"), tables)["messages"]


_PARSED_CSV_CTES = r"""decoded AS (
    SELECT file_id, array_to_string(list_transform(
        regexp_extract_all(hex(file_bytes), '..'), lambda h: chr(('0x' || h)::INT)), '') AS content
    FROM csv_files
), raw_records AS (
    SELECT file_id, generate_subscripts(parts, 1) - 1 AS record_no, unnest(parts) AS record
    FROM (SELECT file_id, list_filter(regexp_extract_all(content,
        '(?:"(?:[^"]|"")*"?)?[^,\r\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\r\n]*)*'), lambda r: r <> '') AS parts
        FROM decoded)
), records AS (
    SELECT file_id, record_no, regexp_full_match(raw[-1], ',"(?:[^"]|"")*') AS unclosed,
        list_transform(raw, lambda f: nullif(
            replace(regexp_extract(f, '^,"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(f, '^,(?:"(?:[^"]|"")*"?)?', ''), '')) AS fields
    FROM (SELECT *, regexp_extract_all(',' || record, ',(?:"(?:[^"]|"")*"?)?[^,]*') AS raw FROM raw_records)
), headers AS (
    SELECT file_id, fields AS header, CASE
        WHEN unclosed THEN 'bad_header'
        WHEN list_has_all(fields, ['label', 'text']) THEN 'mail'
        WHEN list_has_all(fields, ['v1', 'v2']) THEN 'sms'
        ELSE 'bad_header' END AS layout
    FROM records WHERE record_no = 0
), parsed AS (
    SELECT file_id, record_no, layout, unclosed OR len(fields) > len(header) AS malformed,
        fields[list_position(header, if(layout = 'mail', 'label', 'v1'))] AS label,
        fields[list_position(header, if(layout = 'mail', 'text', 'v2'))] AS text
    FROM records JOIN headers USING (file_id) WHERE record_no > 0 AND layout <> 'bad_header')"""

CSV_RECORDS_SQL = f"""WITH {_PARSED_CSV_CTES}
SELECT file_id, record_no, layout, label, text FROM parsed WHERE NOT malformed"""


def csv_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the layout, error counts and class counts for each CSV export."""
    return csv_files.ingest_report(
        csv_files.read_exports(spark, Dataset(spark, data_dir).path("csv_files"))
    )


CSV_FILE_REPORT_SQL = f"""WITH {_PARSED_CSV_CTES}, outcomes AS (
    SELECT file_id, CASE
        WHEN malformed THEN 'malformed'
        WHEN label IS NULL OR label NOT IN ('ham', 'spam') THEN 'bad_label'
        WHEN text IS NULL THEN 'no_text'
        ELSE label END AS outcome
    FROM parsed)
SELECT file_id, coalesce(layout, 'empty') AS status, count(outcome) AS n_records,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'bad_label') AS n_bad_label,
    count(*) FILTER (outcome = 'no_text') AS n_no_text,
    count(*) FILTER (outcome = 'ham') AS n_ham,
    count(*) FILTER (outcome = 'spam') AS n_spam
FROM csv_files LEFT JOIN headers USING (file_id) LEFT JOIN outcomes USING (file_id) GROUP BY ALL"""


def text_lines_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message file into numbered lines."""
    return lines_of(Dataset(spark, data_dir).table("text_files"))


MESSAGE_LINES_SQL = f"WITH {sql.LINES} SELECT * FROM lines"


def select_label_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both corpora into one table of labels and texts."""
    return Dataset(spark, data_dir).both_corpora()


LABELS_AND_TEXTS_SQL = f"WITH {sql.CORPORA} SELECT * FROM corpora"


def label_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each corpus's labels as integers in order of first appearance."""
    data = Dataset(spark, data_dir)
    mail, sms = (
        labels.factorize(data.corpus(layout).drop("text")) for layout in labels.LAYOUTS
    )
    return mail.unionByName(sms)


LABEL_CODES_SQL = f"""WITH {sql.CORPORA}, codes AS (
    SELECT corpus, label, row_number() OVER (PARTITION BY corpus ORDER BY min(row_id)) - 1 AS code
    FROM corpora WHERE label IS NOT NULL GROUP BY corpus, label)
SELECT corpus, row_id, label, coalesce(code, -1) AS label_id
FROM corpora LEFT JOIN codes USING (corpus, label)"""


def typed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid training examples, quarantine the invalid ones, and return all rows with their status."""
    input_vectors = Dataset(spark, data_dir).table("sentence_vectors")
    tables = {
        "examples": labels.get_valid_examples(
            repartition_if_small(input_vectors)
        ).withColumnRenamed("embedding", "features"),
        "quarantine": labels.get_invalid_examples(input_vectors),
    }
    published = storage.publish_tables(new_work_dir(spark, "examples"), tables)
    valid_df = published["examples"].select(
        "example_id", F.lit("ok").alias("status"), "label_id", "features"
    )
    return valid_df.unionByName(
        published["quarantine"].select("example_id", "status"), allowMissingColumns=True
    )


EXAMPLE_STATUS_SQL = f"""SELECT example_id,
    CASE WHEN embedding IS NULL THEN 'no_vector'
         WHEN len(embedding) <> 768 THEN 'wrong_width'
         WHEN NOT {sql.IS_VALID_EMBEDDING} THEN 'not_finite'
         WHEN label IN ('ham', 'spam') THEN 'ok'
         ELSE 'bad_label' END AS status,
    CASE WHEN status = 'ok' THEN (label = 'spam')::BIGINT END AS label_id,
    CASE WHEN status = 'ok' THEN embedding END AS features
FROM sentence_vectors"""


def vector_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the valid input vectors into one column per dimension."""
    vectors = (
        Dataset(spark, data_dir)
        .table("sentence_vectors")
        .where(is_valid_vector("embedding"))
    )
    return vector_csv.vector_to_columns(vectors, ["example_id"])


WIDE_VECTORS_SQL = f"""SELECT example_id, {", ".join(f"embedding[{i + 1}] AS v{i}" for i in range(768))}
FROM sentence_vectors WHERE {sql.IS_VALID_EMBEDDING}"""


def labeled_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled vectors as wide CSV and read them back."""
    examples = labels.get_valid_examples(
        repartition_if_small(Dataset(spark, data_dir).table("sentence_vectors"))
    )
    output_dir = new_work_dir(spark, "labelled-vectors")
    with storage.staged_write(spark, output_dir) as staging_path:
        vector_csv.write_vector_csv(
            examples.withColumnRenamed("label_id", "type"), staging_path
        )
    return vector_csv.read_vector_csv(spark, output_dir)


TYPED_VECTORS_SQL = (
    f"WITH {sql.EXAMPLES} SELECT label_id::INT AS type, embedding FROM examples"
)

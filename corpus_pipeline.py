"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema:
``doc_id, text, lang, source, n_chars``. Extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.llm import byte_bpe
from hamsieve.llm.language_id import UNDETERMINED, train_language_model
from hamsieve.llm.mixing import mix_sources, explode_whole_documents, word_count
from hamsieve.llm.queries import (
    MIX_CONFIG,
    NEAR_DUPLICATE_SETTINGS,
    RANKS_FILE,
    is_held_out,
)
from hamsieve.llm.secrets import find_secrets, redact
from hamsieve.llm.simhash import drop_near_duplicates
from hamsieve.llm.vocabularies import read_ranks, vocabulary_path
from hamsieve.runtime import repartition_if_small, new_work_dir


def _select_with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operator output can't overwrite its fields."""
    return docs.select(*columns, F.struct("*").alias("document"))


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, and fill in missing ``lang`` values.

    Texts that are null or contain no letters are also dropped. If there are no language labels, only those
    texts are dropped. Duplicate rows are preserved.
    """
    docs = repartition_if_small(docs)
    identified = train_language_model(docs.where(~is_held_out())).identify(
        _select_with_document_struct(docs, "text")
    )
    lang = F.coalesce("document.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    accepted = identified.where(~F.col("rejected"))
    return accepted.select(
        F.col("document").withField("lang", lang).alias("document")
    ).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SETTINGS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets, including null texts, are unchanged."""
    scanned = find_secrets(_select_with_document_struct(docs, "text"))
    masked = scanned.withColumn("masked", redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.col("masked") != F.col("text"), F.length("masked")).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document")
        .withField("text", F.col("masked"))
        .withField("n_chars", n_chars)
    )
    return masked.select(document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample whole documents to the target mix. Each appears zero, one or two times with its original id.

    Texts without words are never sampled. A null source is treated as its own source, and duplicate rows
    count as separate documents.
    """
    mixed = mix_sources(
        _select_with_document_struct(docs, "doc_id", "source"),
        MIX_CONFIG,
        size=word_count("document.text"),
    )
    return explode_whole_documents(mixed).select("document.*")


def encode_and_verify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text with byte-level BPE and check that the ids decode back to it.

    Returns ``doc_id, lang, source, n_tokens, ids, round_trips`` for every input row, including duplicates.
    A null text is encoded as an empty string.
    """
    ranks = read_ranks(vocabulary_path(RANKS_FILE))
    checksum = F.xxhash64(F.coalesce("text", F.lit(""))).alias("checksum")
    texts = docs.select("doc_id", "lang", "source", checksum, "text")
    encoded = byte_bpe.encode(
        texts, ranks, keys=["doc_id", "lang", "source", "checksum"]
    )
    return byte_bpe.decode(encoded, byte_bpe.build_token_table(spark, ranks)).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (F.xxhash64("decoded") == F.col("checksum")).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_target_weights),
    ("byte_bpe", encode_and_verify),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared work directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs

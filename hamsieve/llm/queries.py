"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Vocabularies are read from ``TOKENIZER_DIR``.
Large outputs are returned as digests, which is enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.llm import byte_bpe, secrets
from hamsieve.llm.inner_products import quantize, top_inner_products
from hamsieve.llm.language_id import train_language_model
from hamsieve.llm.learned_index import LearnedIndex
from hamsieve.llm.mixing import MixConfig, mix_sources, make_cyclic_weights
from hamsieve.llm.simhash import SimHash, cluster_near_duplicates
from hamsieve.llm.token_counts import count_tokens
from hamsieve.llm.token_files import ids_crc32, write_token_files
from hamsieve.llm.vocabularies import read_ranks, read_word_pieces, vocabulary_path
from hamsieve.runtime import repartition_if_small, new_work_dir

WORD_PIECE_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0

NEAR_DUPLICATE_SETTINGS = SimHash(shingle_words=3, max_bits=2)
MIX_CONFIG = MixConfig(make_cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)

# Hold out 1 in LANGUAGE_FOLDS documents from language training, and use 1 in QUERY_STRIDE vectors as queries.
LANGUAGE_FOLDS = 5
QUERY_STRIDE = 50

TOP_K = 5
QUANTIZATION_SCALE = 256


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", *columns
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and untokenizable words in each document."""
    vocabulary = read_word_pieces(vocabulary_path(WORD_PIECE_FILE))
    counts = count_tokens(
        repartition_if_small(_read_documents(spark, data_dir, "text")), vocabulary
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    docs = _read_documents(spark, data_dir, "text")
    output_dir = new_work_dir(spark, "token-files")
    stored_docs = write_token_files(
        docs, output_dir, vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = repartition_if_small(_read_documents(spark, data_dir, "text", "lang"))
    predictions = train_language_model(docs.where(~is_held_out())).identify(
        docs.drop("lang")
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth vector."""
    vectors = _read_embeddings(spark, data_dir)
    return LearnedIndex.build(vectors).search(_select_query_vectors(vectors), TOP_K)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        repartition_if_small(_read_documents(spark, data_dir, "text")),
        NEAR_DUPLICATE_SETTINGS,
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words selected from each document for a mix 1.5 times the corpus size."""
    mixed = mix_sources(_read_documents(spark, data_dir, "text", "source"), MIX_CONFIG)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    ranks = read_ranks(vocabulary_path(RANKS_FILE))
    encoded = byte_bpe.encode(
        repartition_if_small(_read_documents(spark, data_dir, "text")), ranks
    )
    return byte_bpe.decode(encoded, byte_bpe.build_token_table(spark, ranks)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five inner products after quantization for every fiftieth vector."""
    vectors = _read_embeddings(spark, data_dir).withColumn(
        "embedding", quantize("embedding", QUANTIZATION_SCALE)
    )
    return top_inner_products(vectors, _select_query_vectors(vectors), TOP_K)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's full pattern matches, plus all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in secrets.RULES]
    return secrets.find_secrets(
        _read_documents(spark, data_dir, "text"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )

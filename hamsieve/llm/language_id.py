"""Nearest-centroid language identification with multiple centroids per language and low-confidence rejection.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover different scripts, registers and lengths. A text is assigned the language of the
centroid with the highest cosine similarity. It is rejected if that similarity is far below the baseline for
training texts of the same language and similar length.

Document frequencies and baseline similarities are aggregated over all training texts. Only the centroids are
fitted on a sample, of at most ``sample_per_language`` texts per language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.arrays import slices, unit_rows
from hamsieve.defaults import SEED
from hamsieve.llm.expressions import text_or_empty
from hamsieve.operators.ranking import random_sort_key
from hamsieve.runtime import MAX_BROADCAST_BYTES

UNDETERMINED = "und"

_CHARACTERS_PER_BATCH = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8

# Texts are compared within length bands, defined by the bit length of their normalized character count.
_LENGTH_BANDS = 33

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "band": pa.int32(),
    }
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for language identification.

    N-grams of 1 to ``max_ngram`` characters are hashed into ``2 ** feature_bits`` features. A text is rejected
    when its cosine similarity is below ``min_share`` times the baseline.
    """

    max_ngram: int = 3
    feature_bits: int = 15
    centroids_per_language: int = 4
    sample_per_language: int = 1000
    min_share: float = 0.45
    seed: int = SEED


def _mask_code_tokens(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of visible ASCII runs that contain a digit or ``@``, such as keys and email addresses."""
    is_visible = (code_points > 0x20) & (code_points < 0x7F)
    run_ids = np.cumsum(~is_visible, dtype=np.int32)
    is_code = np.zeros(run_ids[-1] + 1, bool)
    is_code[
        run_ids[
            (code_points == ord("@"))
            | ((code_points >= ord("0")) & (code_points <= ord("9")))
        ]
    ] = True
    return is_visible & is_code[run_ids]


def _to_normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of a text's lowercased words, separated and surrounded by single spaces.

    Code-like tokens carry no language signal, so they are dropped unless the text has no other letters.
    """
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if (is_word_letter := is_letter & ~_mask_code_tokens(code_points)).any():
        is_letter = is_word_letter
    keep_mask = is_letter | np.concatenate([[is_letter.any()], is_letter[:-1]])
    return np.where(is_letter, code_points, ord(" "))[keep_mask]


def _count_ngrams(code_points: np.ndarray, settings: Settings) -> SparseVector:
    counts = np.zeros(2**settings.feature_bits, np.int64)
    for chunk in slices(len(code_points), _CHARACTERS_PER_BATCH):
        hashes = np.zeros(chunk.stop - chunk.start, np.uint32)
        for offset in range(settings.max_ngram):
            next_chars = code_points[chunk.start + offset : chunk.stop + offset]
            hashes = hashes[: len(next_chars)]
            hashes = ((hashes ^ (hashes >> 15)) + next_chars) * _HASH_MULTIPLIER
            np.add.at(counts, hashes >> (32 - settings.feature_bits), 1)
    features = np.flatnonzero(counts > 0)
    return features, counts[features]


def _tf_idf(
    code_points: np.ndarray, idf: np.ndarray, settings: Settings
) -> SparseVector:
    features, counts = _count_ngrams(code_points, settings)
    weights = counts.astype(np.float32) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _inverse_document_frequencies(texts: DataFrame, settings: Settings) -> np.ndarray:
    """Compute smoothed IDF weights by counting document frequencies per partition and summing them in Spark.

    The last entry of each count array holds the number of documents.
    """
    n_features = 2**settings.feature_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for text in batch["text"]:
                doc_freqs[
                    _count_ngrams(_to_normalized_code_points(text.as_py()), settings)[0]
                ] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "texts": doc_freqs[features]})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, texts bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(n_features + 1)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)


def _spherical_kmeans(
    vectors: list[SparseVector], n_features: int, k: int
) -> np.ndarray:
    """Fit up to ``k`` unit centroids, initialized from the first ``k`` vectors. Expects randomly ordered input."""
    members = {cluster: [vector] for cluster, vector in enumerate(vectors[:k])}
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((len(members), n_features))
        for total, cluster in zip(sums, members.values()):
            for features, weights in cluster:
                total[features] += weights
        centroids = unit_rows(sums).astype(np.float32)
        centroids_t = np.ascontiguousarray(centroids.T)
        members = {}
        for features, weights in vectors:
            members.setdefault(np.argmax(weights @ centroids_t[features]), []).append(
                (features, weights)
            )
    return centroids


def _fit_centroids(
    labelled: DataFrame, idf: np.ndarray, settings: Settings
) -> pa.Table:
    """Cluster a seeded sample of each language in a single task and return sorted ``lang, cluster, centroid`` rows."""
    max_languages = MAX_BROADCAST_BYTES // (
        idf.nbytes * settings.centroids_per_language
    )
    lang_counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"the centroids of over {max_languages} languages are too large to broadcast; lower feature_bits"
        )

    # Downsample each language to twice the sample size first, to keep nearly all texts out of the shuffle.
    fraction_entries = [
        value
        for lang, size in lang_counts
        for value in (lang, 2 * settings.sample_per_language / size)
    ]
    random_draw = (
        random_sort_key("language-sample", settings.seed, "doc_id", "text") / 2.0**64
        + 0.5
    ).alias("draw")
    fraction = F.create_map(*map(F.lit, fraction_entries)).cast("map<string, double>")[
        F.col("lang")
    ]
    downsampled = labelled.select("lang", "text", random_draw).where(
        F.col("draw") <= fraction
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = downsampled.withColumn("place", rank).where(
        F.col("place") <= settings.sample_per_language
    )

    def cluster_texts(texts: pa.Table) -> pa.Table:
        vectors = (
            _tf_idf(_to_normalized_code_points(text.as_py()), idf, settings)
            for text in texts.sort_by("place")["text"]
        )
        nonempty_vectors = [vector for vector in vectors if len(vector[0])]
        centroids = _spherical_kmeans(
            nonempty_vectors, len(idf), settings.centroids_per_language
        )
        columns = {
            "cluster": np.arange(len(centroids)),
            "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
        }
        return pa.table({"lang": texts["lang"][: len(centroids)], **columns})

    fitted = sample.groupBy("lang").applyInArrow(
        cluster_texts, "lang string, cluster bigint, centroid array<float>"
    )
    return fitted.toArrow().sort_by([("lang", "ascending"), ("cluster", "ascending")])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``centroids`` has shape (features, centroids), and ``owners`` maps each centroid to its language index.
    ``usual_cosines`` holds the baseline cosine similarities, with shape (languages, length bands).
    """

    settings: Settings
    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    usual_cosines: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` based only on each row's full ``text``, without a shuffle.

        ``score`` is the cosine similarity to the nearest centroid, from 0 to 1, and ties are broken by language
        name. Rejected texts still report their nearest language. Texts that are null or have no letters are
        rejected as ``und`` with score 0. A model with no languages also labels all other texts ``und``, but
        accepts them. All rows are preserved, including duplicates, and existing output columns are replaced.
        """
        output_cols = ("lang_pred", "score", "rejected")
        predictions = docs.select(
            F.struct("*").dropFields(*output_cols).alias("row"),
            self._judge(docs).alias("verdict"),
        )
        return predictions.select("row.*", *(f"verdict.{name}" for name in output_cols))

    def _judge(self, docs: DataFrame) -> Column:
        settings = self.settings
        languages = self.languages
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.idf, self.centroids, self.owners, self.usual_cosines)
        )

        def predict(text: str) -> tuple[str, float, bool, int]:
            idf, centroids, centroid_langs, baselines = broadcast_model.value
            code_points = _to_normalized_code_points(text)
            band = len(code_points).bit_length()
            if not (band and languages):
                return UNDETERMINED, 0.0, not band, band
            features, weights = _tf_idf(code_points, idf, settings)
            cosines = weights.astype(np.float64) @ centroids[features]
            lang_idx = centroid_langs[cosines.argmax()]
            score = min(float(cosines.max()), 1.0)
            return (
                languages[lang_idx],
                score,
                bool(score < settings.min_share * baselines[lang_idx, band]),
                band,
            )

        @F.arrow_udf("lang_pred string, score double, rejected boolean, band int")
        def nearest_centroid(texts: pa.Array) -> pa.Array:
            return pa.array([predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

        # Mark the UDF nondeterministic, or a filter on one of its fields would be pushed down and evaluate it twice.
        return nearest_centroid.asNondeterministic()(text_or_empty("text"))


def _compute_baseline_cosines(model: LanguageModel, labelled: DataFrame) -> np.ndarray:
    """Return the mean cosine similarity of correctly classified training texts, by language and length band.

    Empty bands are interpolated. Below the shortest observed band, the baseline scales with the square root
    of the text length.
    """
    predictions = labelled.select(
        "lang", model._judge(labelled).alias("verdict")
    ).select("lang", "verdict.*")
    correct = predictions.where(
        (F.col("lang") == F.col("lang_pred")) & (F.col("band") > 0)
    )
    # Decimal sums are exact, so the thresholds don't depend on the partitioning.
    means = (
        correct.groupBy("lang", "band")
        .agg(F.avg(F.col("score").cast("decimal(10, 9)")).cast("double"))
        .collect()
    )

    baselines = np.zeros_like(model.usual_cosines)
    bands = np.arange(_LENGTH_BANDS)
    for row, language in zip(baselines, model.languages):
        if observed := sorted(
            (band, mean) for lang, band, mean in means if lang == language
        ):
            row[:] = np.interp(bands, *zip(*observed)) * 2.0 ** (
                np.minimum(bands - observed[0][0], 0) / 2
            )
    return baselines


def train_language_model(
    docs: DataFrame, settings: Settings = Settings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``docs``; ``doc_id`` is used only for sampling.

    Rows with a null text or language are skipped, and rows are not deduplicated. A language is included if at
    least one of its sampled texts contains a letter, so empty input produces a model with no languages.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["lang", "text"])
    idf = _inverse_document_frequencies(labelled, settings)
    fitted = _fit_centroids(labelled, idf, settings)
    centroid_langs = fitted["lang"].combine_chunks().dictionary_encode()
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, len(idf))
    )

    languages = tuple(centroid_langs.dictionary.to_pylist())
    centroids_t = np.ascontiguousarray(centroids.T)
    zero_baselines = np.zeros((len(languages), _LENGTH_BANDS))
    model = LanguageModel(
        settings,
        languages,
        idf,
        centroids_t,
        centroid_langs.indices.to_numpy(),
        zero_baselines,
    )
    return replace(model, usual_cosines=_compute_baseline_cosines(model, labelled))

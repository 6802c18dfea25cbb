"""Text cleaning pipelines and corpus token tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.functions import text as text_functions
from hamsieve.functions import treebank
from hamsieve.operators.dictionaries import Lemmatizer, StopList
from hamsieve.runtime import collect_if_small

MAX_ABBREVIATIONS = 10_000

LEMMAS_ONLY = ("lemmatize",)
FULL_CLEANING = (
    "lower",
    "remove_numbers",
    "remove_punctuation",
    "remove_stopwords",
    "remove_single_letters",
    "lemmatize",
)
PRESETS = {
    "none": (),
    "lemmas": LEMMAS_ONLY,
    "basic": FULL_CLEANING[:-1],
    "full": FULL_CLEANING,
}

TOKENIZERS = {"simple": text_functions.tokenize, "treebank": treebank.tokenize}

_TEXT_STEPS = {
    "lower": text_functions.lower,
    "remove_numbers": text_functions.remove_numbers,
    "remove_punctuation": text_functions.remove_punctuation,
    "remove_single_letters": text_functions.remove_single_letters,
}


class Cleaner:
    """Applies a sequence of text cleaning steps in order.

    ``remove_stopwords`` requires a ``stop_list`` and ``lemmatize`` requires a ``lemmatizer``. Both
    tokenize the text and join the resulting tokens with single spaces.
    """

    def __init__(
        self,
        steps: Sequence[str] = LEMMAS_ONLY,
        stop_list: StopList | None = None,
        lemmatizer: Lemmatizer | None = None,
        tokenizer: str = "simple",
    ):
        self.steps = tuple(steps)
        self.tokenizer = tokenizer
        self._dictionaries = {"remove_stopwords": stop_list, "lemmatize": lemmatizer}
        if tokenizer not in TOKENIZERS:
            raise ValueError(
                f"unknown tokenizer {tokenizer!r}; choose from {list(TOKENIZERS)}"
            )
        for step in self.steps:
            if step not in FULL_CLEANING:
                raise ValueError(
                    f"unknown cleaning step {step!r}; choose from {list(FULL_CLEANING)}"
                )
            if step not in _TEXT_STEPS and self._dictionaries[step] is None:
                raise ValueError(f"cleaning step {step!r} needs its dictionary")

    @property
    def shuffles(self) -> bool:
        return any(
            self._dictionaries[step].shuffles
            for step in self.steps
            if step not in _TEXT_STEPS
        )

    def clean(
        self, df: DataFrame, text_col: str = "text", output_col: str = "cleaned"
    ) -> DataFrame:
        """Add the cleaned ``text_col`` as ``output_col``.

        Nulls are preserved. Text that is removed entirely becomes an empty string.
        """
        df = df.withColumn(output_col, F.col(text_col))
        for step in self.steps:
            if step in _TEXT_STEPS:
                df = df.withColumn(output_col, _TEXT_STEPS[step](output_col))
            else:
                df = self._dictionaries[step].apply(
                    df, TOKENIZERS[self.tokenizer](output_col), output_col
                )
                df = df.withColumn(output_col, text_functions.join_tokens(output_col))
        return df


def build_token_table(
    df: DataFrame, keys: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return one row per token, with the ``keys`` columns, a zero-based ``token_no`` and ``token``."""
    return df.select(
        *keys,
        F.posexplode(text_functions.tokenize(text_col)).alias("token_no", "token"),
    )


def build_treebank_token_table(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str = "text",
    abbreviations: DataFrame | None = None,
) -> DataFrame:
    """Return one row per Treebank token.

    ``sentence_no`` and ``token_no`` are both zero-based positions within the whole text. Each ``word`` in
    ``abbreviations`` is treated like a built-in abbreviation: its period does not end a sentence.
    """
    abbreviation_words = []
    if abbreviations is not None:
        collected = collect_if_small(
            abbreviations.select("word").dropna(), MAX_ABBREVIATIONS
        )
        if collected is None:
            raise ValueError(
                f"abbreviations become part of a pattern, so there may be at most {MAX_ABBREVIATIONS}"
            )
        abbreviation_words = collected["word"].to_pylist()

    def tokenize_sentence(sentence: Column, sentence_no: Column) -> Column:
        return F.transform(
            treebank.sentence_tokens(sentence),
            lambda token: F.struct(
                sentence_no.alias("sentence_no"), token.alias("token")
            ),
        )

    tokens = F.flatten(
        F.transform(treebank.sentences(text_col, abbreviation_words), tokenize_sentence)
    )
    exploded_df = df.select(*keys, F.posexplode(tokens).alias("token_no", "entry"))
    return exploded_df.select(*keys, "entry.sentence_no", "token_no", "entry.token")


def top_terms(cleaned_df: DataFrame, n_terms: int) -> DataFrame:
    """Return the top ``n_terms`` terms per ``label``, ranked by the number of messages containing them.

    Each message is exploded into its distinct terms followed by all its terms, so a single group-by
    with partial aggregation counts both messages and occurrences.
    """
    terms_df = cleaned_df.select(
        "label", F.array_remove(F.split("cleaned", " "), "").alias("terms")
    )
    exploded_df = terms_df.withColumn("once", F.array_distinct("terms")).select(
        "label",
        F.size("once").alias("n_distinct"),
        F.posexplode(F.concat("once", "terms")).alias("at", "term"),
    )
    counts_df = exploded_df.groupBy("label", "term").agg(
        F.count_if(F.col("at") < F.col("n_distinct")).alias("n_messages"),
        F.count_if(F.col("at") >= F.col("n_distinct")).alias("n_occurrences"),
    )
    rank_window = Window.partitionBy("label").orderBy(F.desc("n_messages"), "term")
    ranked_df = counts_df.withColumn("term_rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("term_rank") <= n_terms).select(
        "label", "term_rank", "term", "n_messages", "n_occurrences"
    )

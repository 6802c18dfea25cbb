"""Token lookups against dictionary tables of any size.

A dictionary within the size limit is sent to the executors, which avoids shuffling the messages.
A larger one is joined to the tokens instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.arrays import list_lengths, not_null, to_lists
from hamsieve.operators.joins import salted_left_join
from hamsieve.runtime import collect_if_small, truncate_lineage, create_names_df

# (plural suffix, singular suffix) pairs for regular English nouns.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def look_up_by_join(
    df: DataFrame,
    tokens: Column,
    lookup_df: DataFrame,
    combine: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Join each row's ``tokens`` to ``lookup_df`` (unique ``token``, ``value``) and ``combine`` the results.

    ``combine`` receives an array of ``token, value`` structs in text order, with a null value for each
    unmatched token. The array is null when ``tokens`` is null. To avoid skew, tokens are regrouped by row ID
    rather than by text, which may be heavily duplicated, and the join is salted to spread frequent words.
    """
    keyed_df = truncate_lineage(
        df.withColumns({"_row": F.monotonically_increasing_id(), "_tokens": tokens})
    )
    tokens_df = keyed_df.select(
        "_row", F.posexplode("_tokens").alias("position", "token")
    )
    results_df = (
        salted_left_join(tokens_df, lookup_df, "token", spread_by="_row")
        .groupBy("_row")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "token", "value"))).alias(
                "_finds"
            )
        )
    )
    lookup_results = F.when(
        F.col("_tokens").isNotNull(), F.coalesce("_finds", F.array())
    )
    joined_df = keyed_df.join(results_df.hint("merge"), "_row", "left")
    return joined_df.withColumn(output_col, combine(lookup_results)).drop(
        "_row", "_tokens", "_finds"
    )


class StopList:
    """Removes tokens that exactly match a ``word`` in a stop word table. Matching is case-sensitive."""

    def __init__(self, words_df: DataFrame, max_inlined_words: int = 2_000):
        self._words = words_df.select(F.col("word").alias("token")).dropna()
        self._max_inlined_words = max_inlined_words

    @classmethod
    def english(cls, spark: SparkSession) -> StopList:
        """Build a stop list from Spark's default lowercase English stop words."""
        return cls(
            create_names_df(
                spark, "word", StopWordsRemover.loadDefaultStopWords("english")
            )
        )

    @property
    def shuffles(self) -> bool:
        return self._inlined is None

    @cached_property
    def _inlined(self) -> list[str] | None:
        words = collect_if_small(self._words, self._max_inlined_words)
        return None if words is None else sorted(set(words["token"].to_pylist()))

    @cached_property
    def _entries(self) -> DataFrame:
        return truncate_lineage(self._words.distinct().withColumn("value", F.lit(True)))

    def apply(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add the ``tokens`` that are not stop words as ``output_col``."""
        if self._inlined is not None:
            return df.withColumn(
                output_col, F.filter(tokens, lambda token: ~token.isin(self._inlined))
            )

        def remove_stopwords(lookup_results: Column) -> Column:
            return F.filter(lookup_results, lambda result: result["value"].isNull())[
                "token"
            ]

        return look_up_by_join(df, tokens, self._entries, remove_stopwords, output_col)


def build_lemma_table(lexicon_df: DataFrame, exceptions_df: DataFrame) -> DataFrame:
    """Build a lookup table from word form (``token``) to lemma (``value``), omitting unchanged forms.

    A form's candidates are itself and either its listed exceptions or the results of ``NOUN_SUFFIX_RULES``.
    The shortest candidate in the lexicon is chosen; ties prefer the form itself, then use code point order.
    The suffix rules are applied in reverse to the lexicon, so the table doesn't depend on any corpus.
    """
    lemma = F.col("lemma")
    plural_forms = F.array(
        *(
            F.when(
                lemma.endswith(singular),
                F.concat(F.left(lemma, F.length(lemma) - len(singular)), F.lit(plural)),
            )
            for plural, singular in NOUN_SUFFIX_RULES
        )
    )
    regular_forms_df = lexicon_df.select(
        F.explode(F.array_compact(plural_forms)).alias("word_form"), "lemma"
    )
    candidates_df = (
        lexicon_df.select(lemma.alias("word_form"), "lemma")
        .unionByName(
            regular_forms_df.join(
                exceptions_df.select("word_form"), "word_form", "left_anti"
            )
        )
        .unionByName(
            exceptions_df.select("word_form", "lemma").join(
                lexicon_df, "lemma", "left_semi"
            )
        )
    )
    sort_key = F.struct(F.length(lemma), lemma != F.col("word_form"), lemma)
    return (
        candidates_df.groupBy(F.col("word_form").alias("token"))
        .agg(F.min(sort_key)["lemma"].alias("value"))
        .where(F.col("token") != F.col("value"))
    )


class Lemmatizer:
    """Replaces tokens with their lemmas. Matching is case-sensitive, and every token is treated as a noun."""

    def __init__(
        self,
        lexicon_df: DataFrame,
        exceptions_df: DataFrame,
        max_broadcast_forms: int = 1_000_000,
    ):
        self._table = build_lemma_table(lexicon_df, exceptions_df)
        self._max_broadcast_forms = max_broadcast_forms

    @property
    def shuffles(self) -> bool:
        return self._replace is None

    @cached_property
    def _replace(self) -> Callable[[Column], Column] | None:
        table = collect_if_small(self._table, self._max_broadcast_forms)
        if table is None:
            return None
        columns = (table["token"].combine_chunks(), table["value"].combine_chunks())
        lookup_bc = self._table.sparkSession.sparkContext.broadcast(columns)

        @F.arrow_udf("array<string>")
        def lemmatize(tokens: pa.Array) -> pa.Array:
            forms, lemmas = lookup_bc.value
            flat_tokens = tokens.flatten()
            lemmatized = pc.coalesce(
                lemmas.take(pc.index_in(flat_tokens, forms)), flat_tokens
            )
            return to_lists(lemmatized, list_lengths(tokens), not_null(tokens))

        return lemmatize

    @cached_property
    def _entries(self) -> DataFrame:
        return truncate_lineage(self._table)

    def apply(self, df: DataFrame, tokens: Column, output_col: str) -> DataFrame:
        """Add the lemmas of ``tokens`` as ``output_col``. Tokens without a lemma are left unchanged."""
        if self._replace is not None:
            return df.withColumn(output_col, self._replace(tokens))

        def replace_with_lemmas(lookup_results: Column) -> Column:
            return F.transform(
                lookup_results,
                lambda result: F.coalesce(result["value"], result["token"]),
            )

        return look_up_by_join(
            df, tokens, self._entries, replace_with_lemmas, output_col
        )

"""Sample data for the corpus operator tests. All texts, names and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hamsieve.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n ",
    "a",
    "two words",
    "Trailing spaces  ",
    "b follows the spaces above",
    "  Leading and   inner spaces\n\n\n and breaks \r\n",
    "It's we'll I'D they've 'tis",
    "café naïve é ß İ ΣΑΣ 中文 😀👍🏽 ١٢٣",
    "no\N{NO-BREAK SPACE}break \N{NO-BREAK SPACE} \N{LINE SEPARATOR} \x85 \x1c \x00 \N{ZERO WIDTH NO-BREAK SPACE}",
    "<|endoftext|> 12345 3.14 a-b_c (x) !!! \\ $5",
    "x" * 3000,
    "two words",
]

_SYLLABLES = {
    "north": "th st en wh ing ed or nd".split(),
    "south": "la mi ño ci za pa ue do".split(),
    "east": "ка ло ни то ра ве ск ым".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )

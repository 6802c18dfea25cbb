"""Tests for text functions, dictionary lookups and cleaning pipelines."""

from __future__ import annotations

import re
import string

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamsieve.functions import text, treebank
from hamsieve.operators.cleaning import (
    FULL_CLEANING,
    Cleaner,
    build_treebank_token_table,
)
from hamsieve.operators.dictionaries import Lemmatizer, StopList
from hamsieve.runtime import create_local_df
from tests.sample_tables import TEXTS

SPACES = " \t\n\r\x0b\x1c\x1f\x85\xa0\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}"
ALPHABET = f"abZé ΣİßΑ{SPACES}1٣²'._\\£🎉\N{COMBINING ACUTE ACCENT}"

PYTHON_REFERENCES = {
    text.lower: str.lower,
    text.remove_numbers: lambda value: " ".join(re.split(r"\d+", value)),
    text.remove_punctuation: lambda value: "".join(
        char for char in value if char not in string.punctuation
    ),
    text.remove_single_letters: lambda value: " ".join(
        re.split(r"\s+[a-zA-Z]\s+", value)
    ),
    text.tokenize: lambda value: [
        token for word in value.split() for token in regex.findall(r"[\pL\pN]+|.", word)
    ],
    text.split_lines: str.splitlines,
}


def create_texts_df(spark, values):
    return create_local_df(spark, enumerate(values), "id int, text string")


def apply(spark, function, value):
    return create_texts_df(spark, [value]).select(function("text")).first()[0]


def cleaned(spark, cleaner, values):
    return [
        row.cleaned
        for row in cleaner.clean(create_texts_df(spark, values)).sort("id").collect()
    ]


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(ALPHABET, max_size=30), min_size=20, max_size=40))
def test_text_functions_match_python_references(spark, values):
    rows = (
        create_texts_df(spark, values)
        .select(*(function("text") for function in PYTHON_REFERENCES))
        .collect()
    )
    assert rows == [
        tuple(reference(value) for reference in PYTHON_REFERENCES.values())
        for value in values
    ]


@pytest.mark.parametrize("function", [*PYTHON_REFERENCES, treebank.tokenize])
def test_text_functions_propagate_nulls(spark, function):
    assert apply(spark, function, None) is None


def test_remove_single_letters_handles_long_padding_in_linear_time(spark):
    padded = " " * 2_000_000 + "word"
    assert apply(spark, text.remove_single_letters, padded) == padded


@pytest.mark.parametrize(
    "value, tokens",
    [
        ("They'll say I can't, don't they?", "They 'll say I ca n't , do n't they ?"),
        ('He said "no (never)." Fine.', "He said `` no ( never ) . '' Fine ."),
        ("''so'' it's ``quoted''", "`` so '' it 's `` quoted ''"),
        (
            "It costs $3.88, or £1,715.50 by 9:30.",
            "It costs $ 3.88 , or £1,715.50 by 9:30 .",
        ),
        (
            "Dr. J. Smith's e-mail, e.g. this one...",
            "Dr. J. Smith 's e-mail , e.g. this one ...",
        ),
        (
            "The cats' toys -- you cannot, I'm gonna",
            "The cats ' toys -- you can not , I 'm gon na",
        ),
        ("'Tis O'Neil's wannabe!!", "'T is O'Neil 's wannabe ! !"),
        ("I won't. See http://a.example/B1", "I wo n't . See http : //a.example/B1"),
        (" \r\n", ""),
    ],
)
def test_tokenize_follows_treebank_conventions(spark, value, tokens):
    assert apply(spark, treebank.tokenize, value) == tokens.split()


def test_treebank_token_table_assigns_token_and_sentence_numbers(spark):
    rows = build_treebank_token_table(
        create_texts_df(spark, ["Hi Mr. Li.\r\nWait... what? Well... Go"]), ["id"]
    ).collect()
    assert [row.token_no for row in rows] == list(range(11))
    assert [row.sentence_no for row in rows] == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 3]


def test_listed_abbreviations_are_not_sentence_boundaries(spark):
    texts_df = create_texts_df(spark, ["Ask the Dept. head, a Ph.D. in depth. Thanks."])
    tokens_df = build_treebank_token_table(
        texts_df,
        [],
        abbreviations=create_local_df(spark, [["dept."], ["ph.d."]], "word string"),
    )
    first_sentence = [row.token for row in tokens_df.collect() if row.sentence_no == 0]
    assert first_sentence == [
        "Ask",
        "the",
        "Dept.",
        "head",
        ",",
        "a",
        "Ph.D.",
        "in",
        "depth",
        ".",
    ]


@pytest.mark.parametrize("limit", [100, 0], ids=["inlined", "joined"])
def test_stop_word_removal_requires_exact_match(spark, limit):
    stop_words_df = create_local_df(
        spark, [["the"], ["is"], ["on"], ["the"], ["don't"]], "word string"
    )
    cleaner = Cleaner(["remove_stopwords"], StopList(stop_words_df, limit))
    values = ["The cat is on the mat", "don't", "the the", "", None]
    assert cleaned(spark, cleaner, values) == ["The cat mat", "don ' t", "", "", None]


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast", "joined"])
def test_lemmatizer_applies_suffix_rules_and_exceptions(spark, limit):
    lemmas = "cat cat box goose run glass glasses men man ax axe axis base basis wolf party ab ba".split()
    irregular = [
        ("geese", "goose"),
        ("geese", "goose"),
        ("axes", "axis"),
        ("bases", "gone"),
        ("q", "ba"),
        ("q", "ab"),
    ]
    lemmatizer = Lemmatizer(
        create_local_df(spark, [[lemma] for lemma in lemmas], "lemma string"),
        create_local_df(spark, irregular, "word_form string, lemma string"),
        limit,
    )
    expected = {
        "Cats cats boxes geese running": "Cats cat box goose running",
        "wolves, parties!": "wolf , party !",
        "glasses": "glass",
        "men": "men",
        "axes bases": "axis bases",
        "q catss": "ab catss",
        " ": "",
        None: None,
    }
    assert cleaned(spark, Cleaner(lemmatizer=lemmatizer), expected) == list(
        expected.values()
    )


def test_empty_dictionaries_leave_tokens_unchanged(spark):
    empty_df = create_local_df(spark, [], "word string, word_form string, lemma string")
    lemmatizer = Lemmatizer(empty_df.select("lemma"), empty_df)
    cleaner = Cleaner(["remove_stopwords", "lemmatize"], StopList(empty_df), lemmatizer)
    assert cleaned(spark, cleaner, ["the cats!"]) == ["the cats !"]


def test_full_cleaning_output_is_unchanged_above_broadcast_threshold(spark, small):
    lemmatizer = Lemmatizer(
        small.table("noun_lexicon"),
        small.table("noun_exceptions"),
        max_broadcast_forms=10,
    )
    join_cleaner = Cleaner(
        FULL_CLEANING,
        StopList(small.table("stop_words"), max_inlined_words=10),
        lemmatizer,
    )
    assert cleaned(spark, join_cleaner, TEXTS) == cleaned(
        spark, small.cleaner(FULL_CLEANING), TEXTS
    )


def test_cleaner_supports_treebank_tokenizer(spark):
    stop_list = StopList(spark.range(1).select(F.lit("n't").alias("word")))
    cleaner = Cleaner(["remove_stopwords"], stop_list, tokenizer="treebank")
    assert cleaned(spark, cleaner, ["Don't e-mail."]) == ["Do e-mail ."]


@pytest.mark.parametrize(
    "arguments",
    [{"steps": ["stem"]}, {"steps": ["lemmatize"]}, {"steps": [], "tokenizer": "x"}],
)
def test_cleaner_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        Cleaner(**arguments)


def test_english_stop_list_does_not_require_table(spark):
    cleaner = Cleaner(["remove_stopwords"], StopList.english(spark))
    texts = ["The prize is yours, so you can claim it now!", "i will not be", None]
    assert cleaned(spark, cleaner, texts) == ["The prize , claim !", "", None]

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hamsieve.llm.token_counts import Automaton, count_tokens
from hamsieve.llm.vocabularies import WordPieces, read_word_pieces, vocabulary_path
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

SMALL_VOCABULARY = WordPieces(
    frozenset({"a", "abcdx"}), frozenset({"b", "c", "cdy", "dz"})
)


def greedy_count(word: str, pieces: WordPieces) -> int:
    count, allowed_pieces = 0, pieces.initial
    while word:
        match_length = next(
            (n for n in range(len(word), 0, -1) if word[:n] in allowed_pieces), None
        )
        if match_length is None:
            return -1
        count, word, allowed_pieces = count + 1, word[match_length:], pieces.continuing
    return count


pieces_strategy = st.frozensets(st.text("abé", min_size=1, max_size=4), max_size=12)


@settings(max_examples=150, deadline=None)
@given(
    pieces_strategy,
    pieces_strategy,
    st.lists(st.text("abéè", max_size=12), max_size=30),
)
def test_automaton_counts_match_greedy_tokenization(initial, continuing, words):
    pieces = WordPieces(initial, continuing)
    counts = Automaton.build(pieces).count(pa.array(words, pa.string()))
    assert counts.tolist() == [greedy_count(word, pieces) for word in words]


def test_failure_link_can_emit_multiple_pieces():
    automaton = Automaton.build(SMALL_VOCABULARY)
    assert automaton.count(
        pa.array(["abcdz", "abcdx", "abcd", "a" + "b" * 20_000])
    ).tolist() == [4, 1, -1, 20_001]
    assert automaton.popped.max() > 1


def test_counts_match_wordpiece_tokenizer(spark):
    pieces = read_word_pieces(vocabulary_path("piece_bpe_32k.model"))
    texts = [
        *(text for text in EDGE_CASE_TEXTS if len(text or "") < 1000),
        "x" * 300,
        generate_text(1, 50_000, "south"),
    ]
    counts_df = count_tokens(documents(spark, texts), pieces)
    tokenizer = plain.build_wordpiece_tokenizer(pieces)
    assert "Exchange" not in get_physical_plan(counts_df)
    for row, text in zip(sorted(counts_df.collect()), texts, strict=True):
        encoded = tokenizer.encode((text or "").replace("\x1c", " "))
        expected = (len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0))
        assert (row.n_words, row.n_tokens, row.n_unknown) == expected, text


def test_reads_wordpiece_files_and_rejects_other_tokenizer_types(tmp_path):
    plain.build_wordpiece_tokenizer(SMALL_VOCABULARY).save(
        str(tmp_path / "tokenizer.json")
    )
    assert read_word_pieces(str(tmp_path / "tokenizer.json")) == WordPieces(
        SMALL_VOCABULARY.initial | {"[UNK]"}, SMALL_VOCABULARY.continuing
    )
    with pytest.raises(ValueError, match="not a WordPiece"):
        read_word_pieces(vocabulary_path("byte_bpe_50k.json"))


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs_df = documents(spark, ["ab c"]).withColumns(
        dict.fromkeys(("N_Tokens", "row", "counts", "a.b"), F.lit("kept"))
    )
    rows = count_tokens(docs_df.union(docs_df), SMALL_VOCABULARY).collect()
    assert [tuple(row) for row in rows] == [
        (0, "ab c", "kept", "kept", "kept", 2, 3, 1)
    ] * 2
    assert count_tokens(documents(spark, []), SMALL_VOCABULARY).collect() == []

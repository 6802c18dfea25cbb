"""Dictionary-free text cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII information separators, for use inside a character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# A run of alphanumeric characters, or any other single non-whitespace character.
TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}]++|[^{WHITE_SPACE}]"

# Line terminators, for use inside a character class: vertical whitespace (LF, VT, FF, CR,
# NEL and the line and paragraph separators) and the file, group and record separators.
LINE_ENDS = r"\v\x1c-\x1e"


def lower(text: Column | str) -> Column:
    """Lowercase text using the full Unicode case mapping, including the final sigma.

    Without the collation, the result would depend on the locale of each executor's JVM.
    """
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def remove_numbers(text: Column | str) -> Column:
    """Replace each run of decimal digits, in any script, with one space."""
    return F.regexp_replace(text, r"\p{Nd}++", " ")


def remove_punctuation(text: Column | str) -> Column:
    """Remove ASCII punctuation without inserting a space: ``e-mail`` becomes ``email``, and ``£`` is kept."""
    return F.regexp_replace(text, r"\p{Punct}++", "")


def remove_single_letters(text: Column | str) -> Column:
    """Replace a standalone ASCII letter and the whitespace on both sides of it with one space.

    Matches don't overlap, so ``go a b c now`` becomes ``go b now``. The lookbehind anchors each match to
    the start of a whitespace run, which keeps matching linear-time on heavily padded text.
    """
    space = f"[{WHITE_SPACE}]"
    return F.regexp_replace(
        text, f"{space}(?<!{space}{space}){space}*+[a-zA-Z]{space}++", " "
    )


def tokenize(text: Column | str) -> Column:
    """Split text into word and punctuation tokens, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def join_tokens(tokens: Column | str) -> Column:
    return F.array_join(tokens, " ")


def split_lines(text: Column | str) -> Column:
    """Split text into lines without terminators. Blank lines are kept; a trailing terminator adds no extra line."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^{LINE_ENDS}]*+)(?:\r\n|[{LINE_ENDS}])?"), 1
    )

"""Penn Treebank-style tokenization.

Contractions are split (``don't`` becomes ``do`` and ``n't``), double quotes become paired backticks and
apostrophes, and a period is a token only at the end of a sentence. Hyphenated words, decimals, times
and abbreviations are not split. Sentence boundary detection is rule-based and uses no trained model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsieve.functions.text import WHITE_SPACE

# Words after which a period doesn't end the sentence. Initials and dotted forms need no entry.
ABBREVIATIONS = (
    "co",
    "corp",
    "dr",
    "inc",
    "jr",
    "ltd",
    "mr",
    "mrs",
    "ms",
    "prof",
    "sr",
    "st",
    "vs",
)

# Contractions, each listed as the two tokens it splits into.
CONTRACTIONS = (
    ("can", "not"),
    ("d", "'ye"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("more", "'n"),
    ("'t", "is"),
    ("'t", "was"),
    ("wan", "na"),
)

_WORD = r"[\p{L}\p{N}]"
_QUOTE = """(?:"|'')"""
_CLOSING_PUNCTUATION = r"""[)\]}>"'»”’]"""

_FINAL_PERIOD = rf"\.(?<!\.\.)(?=(?: |{_CLOSING_PUNCTUATION})*+\z)"
_STANDALONE_PUNCTUATION = r"\.{2,}+|--|`++|[;@#$%&?!*()\[\]{}<>«»“”„‘’]|[,:](?!\d)"
_CONTRACTION_PREFIX = "|".join(
    f"{prefix}(?={suffix}(?!{_WORD}))" for prefix, suffix in CONTRACTIONS
)

# Regex substitutions, applied in order, that insert a space at every token boundary in a sentence.
_SPACING_RULES = (
    (rf"{_QUOTE}(?<![^ (\[{{<]{_QUOTE})", " `` "),
    (_QUOTE, " '' "),
    (f"{_STANDALONE_PUNCTUATION}|{_FINAL_PERIOD}", " $0 "),
    (r"(?i)(?<=[^' ])(?:n't|'(?:s|m|d|ll|re|ve)?)(?![^ ])", " $0"),
    (f"(?i)(?<!{_WORD})(?:{_CONTRACTION_PREFIX})", "$0 "),
)


def _build_sentence_boundary_pattern(extra_abbreviations: Sequence[str]) -> str:
    """Build a regex that matches the space between two sentences."""
    abbreviations = sorted(
        {*ABBREVIATIONS, *(word.removesuffix(".") for word in extra_abbreviations)}
        - {""}
    )
    abbreviation_pattern = (
        rf"(?<![\p{{L}}\p{{N}}'’])(?i:{'|'.join(map(re.escape, abbreviations))}|[a-z])"
    )
    terminator_pattern = (
        rf"(?:[!?]|\.(?<!\.\.|{abbreviation_pattern}\.)){_CLOSING_PUNCTUATION}{{0,3}}"
    )
    return rf" (?<=[.!?] |{_CLOSING_PUNCTUATION} )(?:(?<={terminator_pattern} )|(?<=\.\.\. )(?=\p{{Lu}}))"


def sentences(text: Column | str, extra_abbreviations: Sequence[str] = ()) -> Column:
    """Split text into sentences, collapsing whitespace to single spaces."""
    single_spaced = F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]++", " "))
    return F.array_remove(
        F.split(single_spaced, _build_sentence_boundary_pattern(extra_abbreviations)),
        "",
    )


def sentence_tokens(sentence: Column) -> Column:
    """Tokenize a single sentence produced by ``sentences``."""
    for pattern, replacement in _SPACING_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.regexp_extract_all(sentence, F.lit("[^ ]++"), 0)


def tokenize(text: Column | str) -> Column:
    """Tokenize each sentence of a text and return all tokens in order."""
    return F.flatten(F.transform(sentences(text), sentence_tokens))

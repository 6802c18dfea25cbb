"""Pre-tokenization that splits text into words at exactly the same boundaries as tiktoken.

tiktoken doesn't expose its pre-tokens, so they are matched with the ``regex`` package. The two use different
Unicode versions: a recently added letter is a letter in ``regex`` but an unassigned code point in tiktoken.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from hamsieve.llm.batches import text_slices

# Bytes of text converted to Python strings per batch.
_SPLIT_BYTES = 256 * 2**10

_UNASSIGNED_CHAR = chr(0xFFFF)


@cache
def _build_unsupported_char_class() -> str:
    """Build an RE2 class of characters assigned only in ``regex``. Relies on tiktoken encoding only pattern matches."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned = regex.sub(r"\p{Cn}+", "", all_chars)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.sort(
        list(map(ord, probe.decode(probe.encode_ordinary(assigned + _UNASSIGNED_CHAR))))
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs) + "]"


class WordSplitter:
    """Pre-tokenizer that matches ``pattern``, treating characters unknown to tiktoken as unassigned."""

    def __init__(self, pattern: str):
        self._word = regex.compile(pattern)
        self._unknown = _build_unsupported_char_class()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words. ``texts`` must be a non-empty array without nulls."""
        return pa.concat_arrays(
            [self._split_few(texts[rows]) for rows in text_slices(texts, _SPLIT_BYTES)]
        )

    def _split_few(self, texts: pa.Array) -> pa.ListArray:
        has_unknown = pc.match_substring_regex(texts, self._unknown).to_pylist()
        return pa.array(
            map(self._words, texts.to_pylist(), has_unknown), pa.list_(pa.string())
        )

    def _words(self, text: str, has_unknown: bool) -> list[str]:
        if not has_unknown:
            return self._word.findall(text)
        masked_text = pc.replace_substring_regex(
            text, self._unknown, _UNASSIGNED_CHAR
        ).as_py()
        return [
            text[match.start() : match.end()]
            for match in self._word.finditer(masked_text)
        ]

"""A tokenizer of the ``tokenizers`` library, applied inside a task to a batch of whole texts."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hamsieve.llm.batches import (
    concatenate_segments,
    build_list_array,
    lengths_to_offsets,
    from_utf8_bytes,
    text_slices,
    to_utf8_bytes,
)

# The tokenizer keeps about a hundred bytes for each token of a call, so it gets only this much at a time.
_BYTES_PER_CALL = 256 * 2**10

# The tokenizer's cost per input outweighs that of a word, so up to this many words form one input.
_WORDS_PER_INPUT = 64

# Words are remembered with their ids until they take this much room. The frequent ones come early.
_MAX_CACHE_BYTES = 16 * 2**20


def byte_level_token_sizes(definition: str) -> np.ndarray | None:
    """The bytes that each id covers, if the tokenizer is a lossless byte-level one with the usual splitting."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    usual = (
        (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not (splitter["add_prefix_space"] or parts["normalizer"])
        and not any(
            model.get(setting)
            for setting in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        and all(token["special"] for token in parts["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not usual:
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes


class TextEncoder:
    """Ids exactly as the tokenizer gives them, with the strings of special tokens taken as plain text.

    Given the ``token_sizes`` of a byte-level tokenizer, a repeated word is looked up instead of encoded
    again, which is several times faster.
    """

    def __init__(self, definition: str, token_sizes: np.ndarray | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = token_sizes
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of at least one text, none of them null."""
        if self._token_sizes is None:
            calls = (
                self._ids(texts[rows].to_pylist())
                for rows in text_slices(texts, _BYTES_PER_CALL)
            )
            return pa.concat_arrays(
                [pa.array(ids, pa.list_(pa.int32())) for ids in calls]
            )
        words, words_per_text = _split_before_spaces(texts)
        n_known = len(self._known_words)
        coded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(coded.dictionary[n_known:])]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = coded.dictionary, ids
        return concatenate_segments(ids.take(coded.indices[n_known:]), words_per_text)

    def _ids(self, inputs: list[str]) -> list[list[int]]:
        return [
            one.ids
            for one in self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Words are joined where the tokenizer will split them again. The bytes that ids cover tell whose they are."""
        data, offsets = to_utf8_bytes(words)
        apart = ~_find_word_boundaries(data, offsets)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_INPUT == 0
        )
        inputs = from_utf8_bytes(data, offsets[apart])
        calls = (
            self._ids(inputs[some].to_pylist())
            for some in text_slices(inputs, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(chain.from_iterable(calls)), np.int32)
        return build_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)
            ),
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A mask, one longer than ``data``, of the spaces with a visible character of the same string behind them,
    or any visible one before them. A byte-level tokenizer always splits before these.
    """
    visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    continues_visibly = visible[1:].copy()
    continues_visibly[offsets] = False
    return np.append((data == 0x20) & (visible[:-2] | continues_visibly[1:]), False)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts`` and how many each has."""
    data, offsets = to_utf8_bytes(texts)
    is_cut = _find_word_boundaries(data, offsets)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return from_utf8_bytes(data, cuts), np.diff(np.searchsorted(cuts, offsets))

"""Linear-time WordPiece token counting, without materializing the tokens.

Greedy WordPiece tokenization repeatedly consumes the longest matching prefix of a word. A naive implementation
rescans characters. Here the vocabulary is a trie with failure links: for a mismatch on the next byte, each node
stores how many pieces are completed and the node at which the remaining suffix resumes matching. See Song
et al., *Fast WordPiece Tokenization*, 2021.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.arrays import list_lengths
from hamsieve.llm.batches import sum_segments, text_slices, to_utf8_bytes
from hamsieve.llm.expressions import text_or_empty
from hamsieve.llm.vocabularies import WordPieces

# Each Unicode punctuation mark or ASCII symbol counts as a separate word.
_PUNCTUATION = r"([\pP[:punct:]])"

_SLICE_BYTES = 8 * 2**20

# Trie roots for word-initial and continuation pieces, and the dead state for words that can't be tokenized.
_WORD_START, _PIECE_START, _UNKNOWN = 0, 1, 2

# Below this many words, vectorized traversal is slower than a scalar loop.
_MIN_LOCKSTEP_WORDS = 8


class Automaton(NamedTuple):
    """A byte trie with failure links. Edges are sorted by ``node * 256 + byte``."""

    edge_keys: np.ndarray
    edge_targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    popped_at_end: np.ndarray

    @classmethod
    def build(cls, vocab: WordPieces) -> Automaton:
        """Build the automaton. ``popped`` counts the pieces completed by following a node's ``failure`` link.
        ``popped_at_end`` counts those completed when a word ends at the node, or is -1 if it can't be tokenized.
        """
        children, terminal_nodes = _build_trie(vocab)
        failure = [_UNKNOWN] * len(children)
        popped = [0] * len(children)
        popped_at_end = [0, 0] + [-1] * (len(children) - 2)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                if node in terminal_nodes:
                    failure[node], popped[node] = _PIECE_START, 1
                else:
                    fallback, count = failure[parent], popped[parent]
                    while fallback != _UNKNOWN and byte not in children[fallback]:
                        fallback, count = failure[fallback], count + popped[fallback]
                    failure[node], popped[node] = (
                        children[fallback].get(byte, _UNKNOWN),
                        count,
                    )
                if popped_at_end[failure[node]] >= 0:
                    popped_at_end[node] = popped[node] + popped_at_end[failure[node]]
                queue.append(node)

        edges = sorted(
            (node * 256 + byte, child)
            for node, row in enumerate(children)
            for byte, child in row.items()
        )
        sentinel_edge = (len(children) * 256, _UNKNOWN)
        return cls(
            *map(
                np.array, (*zip(*edges, sentinel_edge), failure, popped, popped_at_end)
            )
        )

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the piece count of each word, or -1 if it can't be tokenized. Vectorized across words."""
        data, offsets = to_utf8_bytes(words)
        position, stop = offsets[:-1].copy(), offsets[1:]
        node = np.full(len(words), _WORD_START)
        piece_counts = np.zeros(len(words), np.int64)
        active = np.flatnonzero(position < stop)
        while len(active) >= _MIN_LOCKSTEP_WORDS:
            active_nodes = node[active]
            keys = active_nodes * 256 + data[position[active]]
            edge = np.searchsorted(self.edge_keys, keys)
            has_edge = self.edge_keys[edge] == keys
            node[active] = np.where(
                has_edge, self.edge_targets[edge], self.failure[active_nodes]
            )
            piece_counts[active] += np.where(has_edge, 0, self.popped[active_nodes])
            position[active] += has_edge
            active = active[
                (position[active] < stop[active]) & (node[active] != _UNKNOWN)
            ]
        for word in active:
            node[word], n_pieces = self._walk(
                int(node[word]), data[position[word] : stop[word]].tobytes()
            )
            piece_counts[word] += n_pieces
        trailing_counts = self.popped_at_end[node]
        return np.where(trailing_counts >= 0, piece_counts + trailing_counts, -1)

    def _walk(self, node: int, suffix: bytes) -> tuple[int, int]:
        """Consume ``suffix`` starting at ``node`` and return the final node and the number of completed pieces."""
        n_pieces = position = 0
        while position < len(suffix) and node != _UNKNOWN:
            key = node * 256 + suffix[position]
            edge = self.edge_keys.searchsorted(key)
            if self.edge_keys[edge] == key:
                node = self.edge_targets[edge]
                position = position + 1
            else:
                node, n_pieces = self.failure[node], n_pieces + self.popped[node]
        return node, n_pieces


def _build_trie(vocab: WordPieces) -> tuple[list[dict[int, int]], set[int]]:
    """Return each node's children keyed by byte, and the set of terminal nodes."""
    children: list[dict[int, int]] = [{}, {}, {}]
    terminal_nodes = set()
    for root, entries in (
        (_WORD_START, vocab.initial),
        (_PIECE_START, vocab.continuing),
    ):
        for piece in sorted(entries):
            node = root
            for byte in piece.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
    return children, terminal_nodes


def _count_batch_tokens(automaton: Automaton, texts: pa.Array) -> pa.StructArray:
    """Count words, tokens and unknown words per text, processing each distinct whitespace-delimited chunk once."""
    chunks = pc.utf8_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    words = pc.split_pattern(
        pc.replace_substring_regex(encoded.dictionary, _PUNCTUATION, r" \1 "), " "
    )
    piece_counts = automaton.count(words.flatten())

    per_word = {
        "n_words": piece_counts != 0,
        "n_tokens": np.abs(piece_counts),
        "n_unknown": piece_counts < 0,
    }
    per_chunk = (
        sum_segments(counts, list_lengths(words))[encoded.indices.to_numpy()]
        for counts in per_word.values()
    )
    return pa.StructArray.from_arrays(
        [sum_segments(counts, list_lengths(chunks)) for counts in per_chunk],
        [*per_word],
    )


def count_tokens(
    docs: DataFrame, vocab: WordPieces, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for the untruncated ``text_col``, in one pass without a shuffle.

    Words are split on whitespace, including the four ASCII separators, and each punctuation mark is a word. Text
    is not normalized, so lowercase it first for an uncased vocabulary. Words of any length are tokenized greedily;
    a word that can't be tokenized counts as one token and is also counted in ``n_unknown``. Null and empty texts
    have zero counts. All rows are preserved, including duplicates, and empty input gives empty output. Existing
    columns with the same names as the results are replaced.
    """
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
        tuple(Automaton.build(vocab))
    )

    @F.arrow_udf("n_words bigint, n_tokens bigint, n_unknown bigint")
    def count_word_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(*broadcast_arrays.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _count_batch_tokens(automaton, texts[rows])
                    for rows in text_slices(texts, _SLICE_BYTES)
                ]
            )

    counts_df = docs.select(
        F.struct("*").alias("row"),
        count_word_pieces(text_or_empty(text_col)).alias("counts"),
    )
    count_cols = counts_df.schema["counts"].dataType.names
    return counts_df.select(
        F.col("row").dropFields(*count_cols).alias("row"), "counts"
    ).select("row.*", "counts.*")

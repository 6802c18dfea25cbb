"""Readers for the vocabulary files of pretrained tokenizers.

Each file is read once on the driver and then broadcast, so executors don't need a local copy.
"""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Vocabularies are broadcast, so larger files are rejected. A million-token vocabulary fits within this limit.
MAX_FILE_BYTES = 64 * 2**20

_SENTENCEPIECE_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return str(Path(directory, file_name))


def read_file(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, too many to broadcast"
        )
    return Path(path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file. Lower ids are merged first."""
    lines = (line.split() for line in read_file(path).splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@dataclass(frozen=True)
class WordPieces:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]


def read_word_pieces(path: str) -> WordPieces:
    """The pieces of a WordPiece ``tokenizer.json`` or of a SentencePiece ``.model``."""
    if path.endswith(".json"):
        model = json.loads(read_file(path))["model"]
        if model["type"] != "WordPiece":
            raise ValueError(
                f"{path} holds a {model['type']} tokenizer, not a WordPiece one"
            )
        continuing, initial = _split_by_prefix(
            list(model["vocab"]), model["continuing_subword_prefix"]
        )
    else:
        model = sentencepiece.SentencePieceProcessor(model_proto=read_file(path))
        special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        )
        initial, continuing = _split_by_prefix(
            [model.id_to_piece(i) for i in regular_ids], _SENTENCEPIECE_WORD_START
        )
    return WordPieces(initial, continuing)


def _split_by_prefix(
    pieces: list[str], prefix: str
) -> tuple[frozenset[str], frozenset[str]]:
    """Return the pieces that start with ``prefix``, with the prefix stripped, and the remaining pieces."""
    stripped = frozenset(
        piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
    )
    return stripped - {""}, frozenset(
        piece for piece in pieces if not piece.startswith(prefix)
    )

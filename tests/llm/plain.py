"""Single-process reference implementations of the corpus operators."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from hamsieve.llm.vocabularies import WordPieces, vocabulary_path

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def encoder(file_name: str):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, int]:
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def find_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def pattern_spans(text: str, group: int = 2) -> list[tuple]:
    spans = [
        ("assign", *match.span(group))
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    return spans + [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]


def allocate_capped_shares(sizes: dict, weights: dict, budget: float) -> dict:
    capped_shares = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_shares
        }
        shares = {
            source: (budget - sum(capped_shares.values()))
            * weight
            / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped_shares | shares
        capped_shares |= newly_capped


def top_k_scores(scores: np.ndarray, query_ids, k: int = 5) -> list[tuple]:
    """Return the top ``k`` ``(query_id, rank, vec_id, score)`` rows per query from a score matrix indexed by id."""
    return [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id in query_ids
        for rank, vec_id in enumerate(
            [i for i in np.argsort(-scores[query_id], kind="stable") if i != query_id][
                :k
            ],
            1,
        )
    ]


def build_wordpiece_tokenizer(pieces: WordPieces) -> Tokenizer:
    tokens = [
        "[UNK]",
        *(p for p in pieces.initial if not p.startswith("##")),
        *(f"##{p}" for p in pieces.continuing),
    ]
    vocabulary = {token: i for i, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer

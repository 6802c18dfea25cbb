"""Tests for chat event replay and formatting. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hamsieve.llm.chat import (
    replay_events,
    format_chats,
    extract_masked_texts,
    parse_turns,
)
from hamsieve.runtime import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan, uses_python_workers

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def replayed(events: list[tuple]) -> dict[tuple, tuple]:
    """Deduplicate the events, apply them in ``seq`` order and return the messages that are not deleted."""
    state = {}
    for conv_id, turn, message_id, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        old_role, old_text, deleted = state.get(
            (conv_id, turn, message_id), (None, "", False)
        )
        prefix, deleted = (
            (old_text, deleted) if kind == "delta" else ("", kind == "delete")
        )
        state[conv_id, turn, message_id] = (
            role or old_role,
            prefix + (text or ""),
            deleted,
        )
    return {
        key: (role, text) for key, (role, text, deleted) in state.items() if not deleted
    }


def collect_rendered_parts(rendered_df) -> list:
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parts_df = rendered_df.withColumns(
        {
            "turns": parse_turns(formatted),
            "masked": extract_masked_texts(formatted, spans),
        }
    )
    return parts_df.orderBy("conv_id", F.col("part").asc_nulls_last()).collect()


def test_replay_matches_reference_with_out_of_order_and_duplicate_events(spark):
    rng = random.Random(1)
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 8]
    roles = [None, None, "user", "assistant"]
    texts = [None, "", "a", "b ", "é😀"]
    conv_ids = [None, 1, 2, 3]
    turns = [None, *range(9)]
    events = [
        tuple(map(rng.choice, (conv_ids, turns, [0, 1], [seq], kinds, roles, texts)))
        for seq in range(900)
    ]
    events += rng.sample(events, 200)
    rng.shuffle(events)
    rows = replay_events(
        create_local_df(spark, events, EVENTS_SCHEMA), turns_per_part=4
    ).collect()
    assert {
        (row.conv_id, row.turn, row.message_id): (row.role, row.text) for row in rows
    } == replayed(events)


def test_formats_chat_and_loss_mask_in_one_shuffle(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 0, 0, 5, "edit", None, "Hello 😀"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "What?"),
        (1, 1, 0, 6, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "H"),
        (1, 1, 0, 6, "delta", None, "i"),
        (1, 1, 0, 8, "rating", None, "good"),
        (1, 1, 0, 9, None, None, "lost"),
    ]
    rendered_df = format_chats(
        create_local_df(spark, events, EVENTS_SCHEMA).withColumns(
            {"part": F.lit("x"), "end": F.lit("x")}
        )
    )
    assert get_physical_plan(rendered_df).count(
        "Exchange"
    ) == 1 and not uses_python_workers(rendered_df)
    (row,) = rendered_df.collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHello 😀<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hi"]


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = random.Random(2)
    injection_tokens = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "$1",
        "%41",
        "+",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *("".join(rng.choices(injection_tokens, k=6)) for _ in range(200)),
    ]
    roles = [
        rng.choice(
            ["assistant", "user", None, "".join(rng.choices(injection_tokens, k=3))]
        )
        for _ in texts
    ]
    events = [
        (7, turn, 0, turn, "message", role, text)
        for turn, (role, text) in enumerate(zip(roles, texts))
    ]
    parts = collect_rendered_parts(
        format_chats(create_local_df(spark, events, EVENTS_SCHEMA), turns_per_part=50)
    )

    assert len(parts) == 5 and sum(
        part.formatted.count("<|") for part in parts
    ) == 2 * len(texts)
    turns = [(role or "", text or "") for role, text in zip(roles, texts)]
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert [text for part in parts for text in part.masked] == [
        text for role, text in turns if role == "assistant"
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert format_chats(create_local_df(spark, [], EVENTS_SCHEMA)).collect() == []

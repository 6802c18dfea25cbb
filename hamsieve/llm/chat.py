"""Replay chat event logs into final messages and render them for training, using only DataFrame functions.

A log has one row per event: ``conv_id, turn, message_id, seq, kind, role, text``. Within a conversation,
messages are identified and ordered by ``(turn, message_id)``, and events are ordered by ``seq``. Event kinds:

``message``     starts the message with ``text``, which is often empty for a streamed reply
``delta``       appends ``text``
``edit``        replaces the message with ``text``
``regenerate``  restarts the reply from ``text``, discarding previously streamed content
``delete``      deletes the message, unless a later event replaces it

Conversations are partitioned into parts with a fixed number of turns, so even a very large one is spread across
tasks. Replay and rendering share this single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.llm.expressions import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

_REPLACING_KINDS = ("message", "edit", "regenerate", "delete")


def escape(text: Column) -> Column:
    r"""Escape control tokens by inserting a backslash into each ``<|``, including already escaped ones."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and return the final messages as ``conv_id, part, turn, message_id, role, text``.

    Duplicate events are applied once. Ties on ``seq`` are broken by kind (replacing kinds first), role and
    text, and a null ``seq`` sorts first. A message takes the latest non-null role of its events. Null text is
    treated as empty, and events with a null or unknown kind are ignored. A null id or turn is a valid key and
    sorts last. An empty log produces no rows, and other columns are ignored.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    text = text_or_empty("text").alias("text")
    valid_events = events.where(F.col("kind").isin("delta", *_REPLACING_KINDS))
    event_log = valid_events.select(
        "conv_id", part, "turn", "message_id", "seq", "kind", "role", text
    )

    message_keys = ("conv_id", "part", "turn", "message_id")
    is_delta = F.col("kind") == "delta"
    event = F.struct("seq", is_delta.alias("is_delta"), "kind", "role", "text")
    newest_first = Window.partitionBy(*message_keys).orderBy(event.desc())
    newer_window, running_window = (
        newest_first.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    flagged_events = event_log.repartition("conv_id", "part").withColumns(
        {
            "age": F.row_number().over(newest_first),
            "void": (F.count_if(~is_delta).over(newer_window) > 0)
            | F.lag(event).over(newest_first).eqNullSafe(event),
            "last_role": F.first("role", ignorenulls=True).over(running_window),
        }
    )

    is_active = ~F.col("void")
    oldest_first = F.sort_array(
        F.collect_list(F.when(is_active, F.struct("age", "text"))), asc=False
    )
    messages = flagged_events.groupBy(*message_keys).agg(
        F.max("last_role").alias("role"),
        F.array_join(oldest_first["text"], "").alias("text"),
        F.bool_or(is_active & (F.col("kind") == "delete")).alias("deleted"),
    )
    return messages.where(~F.col("deleted")).drop("deleted")


def render(messages: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Render the messages from ``replay_events`` as ``conv_id, part, formatted, loss_spans``.

    Concatenating the parts in order, nulls last, gives the full conversation. ``loss_spans`` locates the
    ``trained_role`` texts in ``formatted`` as 0-based, end-exclusive code point offsets. Texts are escaped and
    roles are percent-encoded, so neither can inject a turn. A null role is rendered as an empty string.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(text_or_empty("role")), F.lit("\n")
    )
    turns = messages.select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        "role",
        header.alias("header"),
        escape(F.col("text")).alias("body"),
    )

    sort_keys = (F.col("turn").asc_nulls_last(), F.col("message_id").asc_nulls_last())
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.sum(F.length("header") + F.length("body") + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)

    rendered_turn = F.struct(
        "end", F.concat("header", "body", F.lit(TURN_END)).alias("piece")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        turns.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(rendered_turn))["piece"], ""
            ).alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log and render the resulting messages. See ``replay_events`` and ``render``."""
    return render(replay_events(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse the output of ``render`` back into an array of ``struct<role, text>``."""
    turns = F.regexp_extract_all(
        formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
    )

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(F.substr(turn, F.length(role) + 2)).alias("text"),
        )

    return F.transform(turns, parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )

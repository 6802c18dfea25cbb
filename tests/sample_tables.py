"""Small input tables covering edge cases. All messages, senders and malformed files are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DICTIONARIES = ("stop_words", "abbreviations", "noun_lexicon", "noun_exceptions")
LOOKUP_TABLES = ("encoder_tokens", "transformer_files", "model_weights", *DICTIONARIES)

SPAM_CAMPAIGN_TEXT = (
    "You have been picked for a FREE prize!! Claim code Q1 now, offer ends Saturday"
)

TEXTS = [
    SPAM_CAMPAIGN_TEXT,
    "Can you cook the dinners before the children get here?",
    None,
    "",
    " \t\xa0",
    "NA",
    "exit()",
    "zzzunknown qqqunknown",
    "?!...",
    "Don't e-mail \xa35.50, go a b c now",
    "  padded  x  text\r\nsecond line\x0cthird\x85 ",
    'she said "no" \\ twice\x00',
    "ΟΔΟΣ İstanbul STRAßE cafe\N{COMBINING ACUTE ACCENT} 🎉👍🏽",
    "win100now ٣٤x 𝟙𝟘 ² ½ Ⅷ",
    "The geese Knives knives boxes parties women classes",
    "zzz " * 384 + "free prize",
    "please send the notes " * 700,
    *[SPAM_CAMPAIGN_TEXT] * 8,
]

LABELS = [
    "spam",
    "ham",
    "ham",
    "ham",
    "spam",
    "ham",
    None,
    "ham",
    "HAM",
    "ham",
    "spam ",
    "",
    "ham",
]

CSV_FILES = [
    None,
    b"",
    b"\r\n\n",
    b"label,text",
    b"category,text\nham,foreign header\n",
    b'label,"text\nham,header never closes\n',
    b',label,text,mailbox\r\n0,ham,"two\r\nlines, ""quoted""",box\r\n\r\n1,spam,\xa35 prize,box\r\n2,ham\r\n',
    b'v2,v1\r"closed"trailing"quote,ham\rmid"quote,spam\rNA,ham\r"",ham\r,\r""\r a\\,spam \r',
    b'\n"v1","v2",,,\nham,fine,,,\nham,too,many,,,fields\nspam,claim your free prize\nham,"cut off\ninside ""a quote""',
    b"text,label,text,v1,v2\nfirst,ham,second,spam,third\n \n",
    b"label,text\n" + b"spam,free prize now\n" * 9 + b"ham,see you at dinner\n" * 14,
    b"v1,v2\nham,zzzunknown\nham,zzzunknown\nham,thanks for the dinners\n",
]

TEXT_FILES = [
    None,
    "",
    "\n",
    "no line end",
    "\N{ZERO WIDTH NO-BREAK SPACE}one\r\n\ntwo\x0cthree\n",
    "a\rb\x0bc\x1cd\x1de\x1ef\x85g\N{LINE SEPARATOR}h\N{PARAGRAPH SEPARATOR}i\x1fj\n\r\n\n\r",
    *["\n".join(text for text in TEXTS if text is not None)] * 2,
]

RAW_TEXTS = [
    "",
    *(
        f"\N{ZERO WIDTH NO-BREAK SPACE}{content}"
        for content in ("", "\n", "one\r\ntwo\n", "no line end")
    ),
    *("a\x0c", "a\x0c\n", "a\rb\r", "\n\n"),
]


def _make_feed_rows() -> list[tuple]:
    # This local time falls in the US daylight saving time (DST) gap.
    start = datetime(2025, 3, 9, 2, 30)
    rows = []
    for i, (text, sender) in enumerate(
        zip(TEXTS, cycle(["gateway", "gateway", None, "u1", "", "Gateway"]))
    ):
        sent_at = start + timedelta(hours=3 * i)
        rows.append(
            (
                i % 17,
                sender,
                None if i % 7 == 6 else sent_at,
                sent_at + timedelta(days=i % 3),
                text,
            )
        )
    tied_rows = [
        (99, "u2", start, start, text)
        for text in (None, "", "free prize", "\xe9", "🎉", "\N{FULLWIDTH TILDE}")
    ]
    return [*rows, *tied_rows, *[rows[0]] * 15]


def _make_vector_rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(4, 768))
    valid = [
        np.round((centroids[i % 4] + rng.normal(size=768) / 2) * 32) / 1024
        for i in range(30)
    ]
    non_finite = [
        [invalid_value, *valid[0][1:]]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    wrong_shape = [None, [], valid[0][:384], [*valid[0], 0.0]]
    vectors = [
        *wrong_shape,
        np.zeros(768),
        *non_finite,
        *valid,
        2 * valid[1],
        *[valid[2]] * 20,
    ]
    ids = rng.permutation(len(vectors)) * 2**33 - 2**35
    return [
        (int(i), label, None if v is None else list(v))
        for i, label, v in zip(ids, cycle(LABELS), vectors)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    messages = list(enumerate(zip(cycle(LABELS), TEXTS * 2)))
    return {
        "message_feed": _make_feed_rows(),
        "csv_files": [
            (2**34 + i, "export.csv", content) for i, content in enumerate(CSV_FILES)
        ],
        "text_files": [
            (i * 2**32 - 2, "batch.txt", content)
            for i, content in enumerate(TEXT_FILES)
        ],
        "mail_corpus": [
            (2**33 + i, label, text, "box") for i, (label, text) in reversed(messages)
        ],
        "sms_corpus": [
            (2**33 + 20 - i, label, text, "spill") for i, (label, text) in messages
        ],
        "documents": [(i, text, "en", "made up", 0) for i, text in enumerate(TEXTS)],
        "labels": [
            (i, None if i % 9 == 8 else int(TEXTS[i] != SPAM_CAMPAIGN_TEXT), 0)
            for i in range(len(TEXTS) - 2)
        ],
        "sentence_vectors": _make_vector_rows(),
    }


def write_table(path: Path, rows: Iterable[Sequence], reference_path: str) -> None:
    """Write ``rows`` using the schema of the Parquet file at ``reference_path``."""
    schema = pq.read_schema(reference_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_dataset(
    output_dir: Path, source_dir: str, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    for name in LOOKUP_TABLES:
        if name not in tables:
            (output_dir / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet", rows, f"{source_dir}/{name}.parquet"
        )
    return str(output_dir)

"""Detect credentials in text with regex patterns and sliding-window entropy, using only column expressions.

Patterns match values assigned to names like ``password``, access key ids and long hexadecimal strings. The
entropy scan detects keys with no known format: a window slides over each candidate string of a character class,
updating its character counts incrementally, and windows whose Shannon entropy reaches the class's
threshold are merged into spans. An allow list suppresses harmless entropy candidates, but never pattern matches.

Spans are ``struct<kind, start, end>`` with zero-based code point offsets and an exclusive end.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.llm.expressions import let, prefix_sums, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A regex rule. Capture ``group`` of ``pattern`` must end the match and have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags ``window`` consecutive ``alphabet`` (ASCII) characters with at least ``min_bits`` entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 0 < self.window < 256:
            raise ValueError(f"a window has 1 to 255 characters, not {self.window}")


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", _ASSIGNMENT, group=2, min_length=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Candidates containing a match for any of these patterns are not treated as secrets.
ALLOW_LIST = (
    r"^[0-9_/+-]*+$",  # numbers and dates
    r"^(?:[a-z_/+-]*+|[A-Z_/+-]*+)$",  # all-lowercase or all-uppercase words and paths
    r"^(?:[A-Z][a-z]++|[a-z]{3,}+|[0-9]{1,4}+(?![0-9])|[_/+-])*+$",  # identifiers made of words
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|abcdefgh|0123456789",  # placeholders and alphabets
    r"^sha(?:256|384|512)-",  # package integrity hashes
)

MASK = "[SECRET]"

# Entropy sums use fixed-point integers at this scale, so incremental updates don't accumulate rounding error.
_UNITS_PER_BIT = 2**32

_EMPTY_RANGES_SQL = "cast(array() as array<struct<start: int, end: int>>)"


def _make_range(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _make_span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``struct<value, start>``, with offsets from cumulative lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        ends_or_empty = F.when(F.size(values) > 0, ends).otherwise(F.array())
        return F.zip_with(
            values,
            ends_or_empty,
            lambda value, end: F.struct(
                value.alias("value"), (end - F.length(value)).alias("start")
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _find_rule_spans(text: Column, rule: Rule, whole_matches: bool) -> Column:
    def get_secret_length(match: Column) -> Column:
        return F.length(
            F.regexp_extract(match["value"], rule.pattern, rule.group)
            if rule.group
            else match["value"]
        )

    def to_span(match: Column) -> Column:
        end = match["start"] + F.length(match["value"])
        return _make_span(
            rule.kind,
            match["start"] if whole_matches else end - get_secret_length(match),
            end,
        )

    valid_matches = F.filter(
        _find_matches(text, rule.pattern),
        lambda match: get_secret_length(match) >= rule.min_length,
    )
    return F.transform(valid_matches, to_span)


def _merge_ranges(ranges: Column) -> Column:
    """Merge ``ranges`` into sorted, disjoint ranges. With starts and ends sorted independently, a gap occurs
    wherever a start is greater than the previous end."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _make_range)

    def merge(input_ranges: Column) -> Column:
        starts = F.sort_array(input_ranges["start"])
        ends = F.sort_array(input_ranges["end"])
        return let(
            _make_range(starts, ends),
            lambda bounds: merge_sorted_bounds(bounds["start"], bounds["end"]),
        )

    return let(ranges, merge)


def _find_high_entropy_ranges(run: Column, char_class: CharacterClass) -> Column:
    """Return the ranges of ``run`` covered by high-entropy windows.

    A window of n characters with counts c has entropy log2(n) - sum(c log2 c) / n. Only two terms of that sum,
    stored as ``load``, change when the window slides. Counts are encoded as the code points of a string, one per
    alphabet character, because Spark can replace one of those without iterating over the others.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(width + 1)
    ]
    term_deltas = F.array(
        *(
            F.lit(terms[count + 1] - terms[count]).cast("bigint")
            for count in range(width)
        )
    )
    max_term_sum = round(
        (math.log2(width) - char_class.min_bits) * width * _UNITS_PER_BIT
    )

    def make_state(counts: Column, term_sum: Column, ranges: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("load"), ranges.alias("ranges")
        )

    def slide_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        end = step["end"]
        n_entering, n_leaving = (
            F.ascii(F.substr(state["counts"], pos, F.lit(1)))
            for pos in (entering, leaving)
        )
        incremented_counts = F.overlay(
            state["counts"], F.char(n_entering + 1), entering
        )
        updated_counts = F.when(leaving.isNull(), incremented_counts).otherwise(
            F.overlay(incremented_counts, F.char(n_leaving - 1), leaving)
        )
        delta = F.get(term_deltas, n_entering) - F.coalesce(
            F.get(term_deltas, n_leaving - 1), F.lit(0)
        )
        counts = F.when(entering == leaving, state["counts"]).otherwise(updated_counts)
        term_sum = state["load"] + F.when(entering == leaving, 0).otherwise(delta)

        ranges = state["ranges"]
        last_range = F.try_element_at(state["ranges"], F.lit(-1))
        merged = F.array_append(
            F.slice(ranges, 1, F.size(ranges) - 1),
            _make_range(last_range["start"], end),
        )
        appended = F.array_append(ranges, _make_range(end - width, end))
        updated_ranges = F.when(last_range["end"] >= end - width, merged).otherwise(
            appended
        )
        return make_state(
            counts,
            term_sum,
            F.when(
                (end >= width) & (term_sum <= max_term_sum), updated_ranges
            ).otherwise(ranges),
        )

    def build_steps(symbols: Column) -> Column:
        def make_step(symbol: Column, i: Column) -> Column:
            leaving = F.get(symbols, i - width)
            return F.struct(
                symbol.alias("entering"), leaving.alias("leaving"), (i + 1).alias("end")
            )

        return F.transform(symbols, make_step)

    symbols = F.transform(
        F.split(run, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)),
    )
    initial_state = make_state(
        F.repeat(F.char(F.lit(0)), len(char_class.alphabet)),
        F.lit(0).cast("bigint"),
        F.expr(_EMPTY_RANGES_SQL),
    )
    return F.aggregate(let(symbols, build_steps), initial_state, slide_window)["ranges"]


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex for maximal runs of ``alphabet``. The lookbehind avoids retrying at each letter of a word."""
    char_set = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_set}){char_set}{{{min_length},}}"


def _find_entropy_spans(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Find high-entropy spans. Scan the text once for candidates of any class, then scan only those per class."""

    def find_candidates(value: Column, alphabet: str, min_length: int) -> Column:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        return F.filter(
            _find_matches(value, _build_run_pattern(alphabet, min_length)),
            lambda run: ~run["value"].rlike(allow_pattern),
        )

    def find_class_spans(candidate: Column, char_class: CharacterClass) -> Column:
        def find_run_spans(run: Column) -> Column:
            offset = candidate["start"] + run["start"]
            ranges = _find_high_entropy_ranges(run["value"], char_class)
            return F.transform(
                ranges,
                lambda bounds: _make_span(
                    char_class.kind, offset + bounds["start"], offset + bounds["end"]
                ),
            )

        return F.flatten(
            F.transform(
                find_candidates(
                    candidate["value"], char_class.alphabet, char_class.window
                ),
                find_run_spans,
            )
        )

    candidates = find_candidates(
        text,
        "".join(c.alphabet for c in char_classes),
        min(c.window for c in char_classes),
    )
    return F.flatten(
        F.transform(
            candidates,
            lambda candidate: F.concat(
                *(find_class_spans(candidate, c) for c in char_classes)
            ),
        )
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, the spans found in ``text``, sorted by start and then by kind as listed. Does not shuffle.

    A rule's span covers its capture ``group``, which is the part to mask. With ``whole_matches`` it covers the
    full match, including for example the name and operator before an assigned value.

    Spans of different kinds may overlap. Null and empty texts have no spans, and long texts are scanned in
    full. All rows are kept, including duplicates, empty input produces empty output, and an existing
    ``secrets`` column is overwritten.
    """
    kinds = F.array(*(F.lit(detector.kind) for detector in (*rules, *char_classes)))

    def find_spans(text: Column) -> Column:
        entropy_spans = (
            [_find_entropy_spans(text, char_classes, allow_list)]
            if char_classes
            else []
        )
        spans = F.concat(
            *(_find_rule_spans(text, rule, whole_matches) for rule in rules),
            *entropy_spans,
        )
        keyed_spans = F.transform(
            spans,
            lambda span: F.struct(
                span["start"], F.array_position(kinds, span["kind"]), span.alias("span")
            ),
        )
        return F.sort_array(keyed_spans)["span"]

    return docs.withColumn("secrets", let(text_or_empty("text"), find_spans))


def redact(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace each merged range of ``spans`` with one ``mask``. Text without spans, including null, is unchanged."""

    def replace_ranges(ranges: Column, characters: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        stops = F.array_append(ranges["start"], F.size(characters))
        unmasked_parts = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(characters, start + 1, stop - start),
        )
        return F.array_join(
            F.transform(unmasked_parts, lambda part: F.array_join(part, "")), mask
        )

    def apply_mask(ranges: Column) -> Column:
        masked = let(
            F.split(text, ""), lambda characters: replace_ranges(ranges, characters)
        )
        return F.when(F.size(ranges) > 0, masked).otherwise(text)

    return let(_merge_ranges(spans), apply_mask)

"""Helpers for operators written entirely as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Arrays can't be appended to in place, so a plain fold would be quadratic. This Hillis-Steele scan adds the
    array to itself shifted by 1, 2, 4 and so on, which is O(n log n).
    """

    def add_shifted(acc: Column, shift: Column) -> Column:
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - shift), F.lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda n: F.pow(F.lit(2), n).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))

"""Validation and reshaping of ``array<float>`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsieve.defaults import VECTOR_WIDTH


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and infinity. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components. Never returns null.

    ``array_contains`` returns null when there is no match and the array contains a null. Unlike
    ``forall``, it supports code generation.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, F.lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def is_valid_vector(vector: Column | str, width: int = VECTOR_WIDTH) -> Column:
    """Check that a vector has exactly ``width`` components, all finite. Never returns null."""
    return F.array_size(vector).eqNullSafe(width) & all_finite(vector)


def is_zero(vector: Column | str) -> Column:
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def is_valid_nonzero_vector(vector: Column | str, width: int = VECTOR_WIDTH) -> Column:
    """Check that a vector is valid and nonzero, so that cosine distance is defined. Never returns null."""
    return is_valid_vector(vector, width) & ~is_zero(vector)

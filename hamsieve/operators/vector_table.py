"""Input table for the vector operators: nearest-neighbour search, layout and k-means."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.defaults import VECTOR_WIDTH
from hamsieve.functions.vectors import is_valid_nonzero_vector, is_valid_vector


@dataclass(frozen=True)
class VectorTable:
    """A DataFrame with a unique integer ID column and a vector column.

    Invalid vectors are filtered out. Zero vectors have no direction, so they are also filtered out
    unless ``keep_zero`` is set.
    """

    rows: DataFrame
    id_column: str = "example_id"
    vector_column: str = "embedding"
    width: int = VECTOR_WIDTH
    keep_zero: bool = False

    @property
    def usable(self) -> DataFrame:
        """The rows that pass vector validation, with all their columns."""
        is_valid = is_valid_vector if self.keep_zero else is_valid_nonzero_vector
        return self.rows.where(is_valid(self.vector_column, self.width))

    @property
    def points(self) -> DataFrame:
        """The valid rows, projected to ``id`` and a float32 ``vector``."""
        return self.usable.select(
            F.col(self.id_column).cast("long").alias("id"),
            F.col(self.vector_column).cast("array<float>").alias("vector"),
        )

    def max_points(self) -> int:
        """Return an upper bound on the valid row count without scanning the vector column."""
        return self.rows.count()

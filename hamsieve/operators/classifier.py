"""The spam classifier: checkpoint serialization, validation and scoring of a vector column."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.arrays import to_matrix, to_vectors
from hamsieve.defaults import LAYER_WIDTHS
from hamsieve.functions.scores import predicted_class
from hamsieve.functions.vectors import all_finite, is_finite
from hamsieve.operators.network import get_layer_views, compute_logits, parameter_count

# Checkpoint table schema: one row per unit, with one weight per input of that unit.
WEIGHTS_SCHEMA = (
    "model_name string, layer int, unit int, bias float, weights array<float>"
)


class InvalidCheckpoint(ValueError):
    """Raised when a checkpoint is missing, has the wrong shape or contains non-finite values."""


@dataclass(frozen=True, eq=False)
class Classifier:
    """A dense network with ReLU activations and two output logits: not spam, then spam.

    Its size is fixed by ``widths`` (2.3 MB by default), so it is safe to broadcast.
    """

    name: str
    parameters: np.ndarray
    widths: tuple[int, ...] = LAYER_WIDTHS

    @classmethod
    def from_table(
        cls, checkpoints_df: DataFrame, name: str, widths: Sequence[int] = LAYER_WIDTHS
    ) -> Classifier:
        """Load the checkpoint ``name`` from a weights table, raising ``InvalidCheckpoint`` if it is invalid."""
        units_df = checkpoints_df.where(F.col("model_name") == name)
        n_units = sum(widths[1:])
        expected, valid_width, finite = _build_unit_checks(widths)
        # Collecting one extra row is enough to detect an oversized checkpoint.
        table = (
            units_df.withColumn("sound", expected & valid_width & finite)
            .limit(n_units + 1)
            .toArrow()
        )
        n_valid = (
            table.filter(table["sound"])
            .group_by(["layer", "unit"])
            .aggregate([])
            .num_rows
        )
        if not table.num_rows == n_valid == n_units:
            report = validate_checkpoints(units_df, widths).first()
            raise InvalidCheckpoint(
                f"checkpoint {name!r} is unusable: {report.asDict() if report else 'absent'}"
            )

        table = table.sort_by([("layer", "ascending"), ("unit", "ascending")])
        parameters = np.empty(parameter_count(widths), np.float32)
        for weights, biases in get_layer_views(parameters, widths):
            layer = table[: len(biases)]
            table = table[len(biases) :]
            weights[:] = to_matrix(layer["weights"].combine_chunks(), weights.shape[1])[
                0
            ]
            biases[:] = layer["bias"].to_numpy()
        return cls(name, parameters, tuple(widths))

    def to_table(self, spark: SparkSession) -> DataFrame:
        layer_tables = [
            pa.table(
                {
                    "model_name": [self.name] * len(biases),
                    "layer": np.full(len(biases), layer_idx, np.int32),
                    "unit": np.arange(len(biases), dtype=np.int32),
                    "bias": biases,
                    "weights": to_vectors(weights, np.ones(len(biases), bool)),
                }
            )
            for layer_idx, (weights, biases) in enumerate(
                get_layer_views(self.parameters, self.widths)
            )
        ]
        return spark.createDataFrame(pa.concat_tables(layer_tables), WEIGHTS_SCHEMA)

    @cached_property
    def _logits(self) -> Callable[[str], Column]:
        return _make_logits_function([self])

    def score(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add ``logits`` and ``prediction``, both null unless the vector is complete and finite.

        Requires no shuffle and supports streaming. When the vectors come directly from an encoder and are
        not in the output, Spark runs both UDFs in one Python call and the vectors never enter the JVM.
        """
        scored_df = df.withColumn("logits", self._logits(vector_col))
        return scored_df.withColumn("prediction", predicted_class(F.col("logits")))


def _make_logits_function(classifiers: Sequence[Classifier]) -> Callable[[str], Column]:
    """Build a UDF that maps each vector to the concatenated logits of all ``classifiers``."""
    models = [(classifier.parameters, classifier.widths) for classifier in classifiers]
    models_bc = SparkSession.active().sparkContext.broadcast(models)
    width = classifiers[0].widths[0]

    @F.arrow_udf("array<double>")
    def classify(vectors: pa.Array) -> pa.Array:
        matrix, valid_mask = to_matrix(vectors, width)
        return to_vectors(
            np.hstack([compute_logits(*model, matrix) for model in models_bc.value]),
            valid_mask,
        )

    return classify


def score_with_each(
    df: DataFrame, classifiers: Sequence[Classifier], vector_col: str = "embedding"
) -> DataFrame:
    """Score with multiple classifiers in one pass, returning one row per input row and ``model_name``."""
    logits_df = df.withColumn("_logits", _make_logits_function(classifiers)(vector_col))
    model_structs = (
        F.struct(
            F.lit(classifier.name).alias("model_name"),
            F.slice("_logits", 2 * i + 1, 2).alias("logits"),
        )
        for i, classifier in enumerate(classifiers)
    )
    scored_df = logits_df.select(*df.columns, F.inline(F.array(*model_structs)))
    return scored_df.withColumn("prediction", predicted_class(F.col("logits")))


def _build_unit_checks(widths: Sequence[int]) -> tuple[Column, Column, Column]:
    """Build predicates checking that a row is an expected unit, has one weight per layer input, and is finite."""
    n_inputs = F.get(F.lit(list(widths[:-1])), "layer")
    n_units = F.get(F.lit(list(widths[1:])), "layer")
    expected = (F.col("unit") >= 0) & (F.col("unit") < F.coalesce(n_units, F.lit(0)))
    valid_width = F.array_size("weights").eqNullSafe(n_inputs)
    return expected, valid_width, is_finite("bias") & all_finite("weights")


def validate_checkpoints(
    checkpoints_df: DataFrame, widths: Sequence[int] = LAYER_WIDTHS
) -> DataFrame:
    """Return the size, error counts and a ``valid`` flag for each ``model_name`` in a weights table."""
    expected, valid_width, finite = _build_unit_checks(widths)
    report_df = checkpoints_df.groupBy("model_name").agg(
        F.count("*").alias("n_units"),
        F.sum(1 + F.coalesce(F.array_size("weights"), F.lit(0))).alias("n_parameters"),
        (
            sum(widths[1:]) - F.count_distinct(F.when(expected, F.col("layer")), "unit")
        ).alias("missing_units"),
        F.count_if(~expected).alias("extra_units"),
        F.count_if(expected & ~valid_width).alias("wrong_width"),
        F.count_if(~finite).alias("not_finite"),
    )
    return report_df.withColumn(
        "valid",
        F.greatest("missing_units", "extra_units", "wrong_width", "not_finite") == 0,
    )

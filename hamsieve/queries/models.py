"""Validating, saving and loading model checkpoints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hamsieve.operators.classifier import WEIGHTS_SCHEMA, validate_checkpoints
from hamsieve.queries.dataset import Dataset
from hamsieve.runtime import create_local_df, new_work_dir
from hamsieve.sources import models


def checkpoint_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's size and validation errors."""
    return validate_checkpoints(Dataset(spark, data_dir).table("model_weights"))


CHECKPOINT_FAULTS_SQL = """WITH shape(layer, n_inputs, width) AS (
    VALUES (0, 768, 512), (1, 512, 256), (2, 256, 128), (3, 128, 64), (4, 64, 32), (5, 32, 16), (6, 16, 8),
        (7, 8, 4), (8, 4, 2)
), checked AS (
    SELECT *, coalesce(unit >= 0 AND unit < width, false) AS expected
    FROM model_weights LEFT JOIN shape USING (layer))
SELECT model_name, count(*) AS n_units, sum(1 + len(weights))::BIGINT AS n_parameters,
    1022 - count(DISTINCT (layer, unit)) FILTER (expected) AS missing_units,
    count(*) FILTER (NOT expected) AS extra_units,
    count(*) FILTER (expected AND len(weights) <> n_inputs) AS wrong_width,
    count(*) FILTER (len(list_filter(list_append(weights, bias), lambda x: isfinite(x))) <= len(weights))
        AS not_finite,
    missing_units + extra_units + wrong_width + not_finite = 0 AS valid
FROM checked GROUP BY model_name"""

VALID_CHECKPOINT_NAMES_SQL = (
    f"SELECT model_name FROM ({CHECKPOINT_FAULTS_SQL}) WHERE valid"
)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each valid checkpoint as a separate model, verify that it loads, and return the saved weights."""
    data = Dataset(spark, data_dir)
    feature_settings = data.featurizer().settings
    weight_dfs = [create_local_df(spark, [], WEIGHTS_SCHEMA)]
    for classifier in models.load_valid_checkpoints(data.table("model_weights")):
        model_dir = new_work_dir(spark, "model")
        models.save_and_reload(spark, classifier, model_dir, feature_settings)
        weight_dfs.append(models.load_weights(spark, model_dir))
    return reduce(DataFrame.unionByName, weight_dfs)


VALID_WEIGHTS_SQL = f"""SELECT model_name, layer, unit, bias, weights FROM model_weights
WHERE model_name IN ({VALID_CHECKPOINT_NAMES_SQL})"""

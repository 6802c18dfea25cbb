"""Tests for temporary storage, atomic writes and performance-critical query plans."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from hamsieve import runtime, storage
from hamsieve.operators.joins import balanced_left_join
from hamsieve.queries import evaluation, sampling


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def make_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_work_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_work_dir(session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_cluster_session({}))


def test_only_small_tables_are_collected(spark):
    assert runtime.collect_if_small(spark.range(5), 5).num_rows == 5
    assert runtime.collect_if_small(spark.range(10**12), 5) is None


def test_tables_are_published_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    storage.publish_tables(output_dir, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="simulated failure"):
        failing_df = spark.range(2).where(F.raise_error("simulated failure").isNull())
        storage.publish_tables(output_dir, {"a": spark.range(2), "b": failing_df})
    assert (
        spark.read.parquet(
            f"{storage.get_current_version_path(spark, output_dir)}/a"
        ).count()
        == 1
    )
    assert (
        storage.publish_tables(output_dir, {"a": spark.range(3), "b": spark.range(3)})[
            "a"
        ].count()
        == 3
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=1",
        "version=2",
    ]


def test_existing_output_is_never_overwritten(spark, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with pytest.raises(FileExistsError), storage.staged_write(
        spark, f"{tmp_path}/kept"
    ) as staging_path:
        storage.write_bytes(spark, staging_path, b"new")
    assert (tmp_path / "kept").read_text() == "kept"


def test_scoring_uses_single_python_eval_without_shuffle(small, plan_of):
    scored_df = small.classifier("rev2").score(
        small.featurizer().transform(small.table("message_feed"))
    )
    plan = plan_of(scored_df.select("msg_id", "prediction"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<msg_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.misclassified_messages,
        evaluation.threshold_sweep,
        evaluation.evaluate_checkpoints,
    ],
)
def test_reports_run_the_classifier_once(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert (
        plan.count("classify(")
        == plan.count("embed_tokens(")
        == plan.count("ArrowEvalPython")
        == 1
    )


def test_train_test_split_avoids_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(sampling.train_test_split(spark, small_dir))


def test_skewed_input_is_repartitioned_across_all_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(100 * n_cores**2, numPartitions=n_cores)
    repartitioned_df = runtime.repartition_if_unbalanced(
        df.where(F.col("id") < 100 * n_cores)
    )
    assert [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ] == [100] * n_cores
    assert runtime.repartition_if_unbalanced(df.where("id < 0")).count() == 0


def test_salted_join_stays_balanced_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(80_000).withColumn(
        "token", F.when(F.col("id") % 100 > 0, 0).otherwise(F.col("id"))
    )
    lookup_df = session.range(0, 40_000).select(
        F.col("id").alias("token"), F.lit(1).alias("value")
    )
    joined_df = balanced_left_join(
        skewed_df, lookup_df, "token", spread_by="id", max_rows=10
    )
    agg_exprs = F.count("*").alias("rows"), F.sum("value").alias("found")
    stats_pdf = joined_df.groupBy(F.spark_partition_id()).agg(*agg_exprs).toPandas()
    assert (stats_pdf.rows.sum(), stats_pdf.found.sum()) == (
        80_000,
        79_600,
    ) and stats_pdf.rows.max() < 35_000


def test_partition_count_scales_with_input_size(spark, large_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**16)
    feed_df = session.read.parquet(f"{large_dir}/message_feed.parquet")
    assert (
        runtime.get_partition_count(session, feed_df)
        == Path(large_dir, "message_feed.parquet").stat().st_size // 2**16
    )
    assert (
        runtime.get_input_bytes(
            runtime.truncate_lineage(session.range(100_000).select(F.xxhash64("id")))
        )
        > 800_000
    )


def test_temporary_checkpoint_cleanup_deletes_only_owned_checkpoints(spark):
    external_df = runtime.truncate_lineage(spark.range(10))
    with runtime.TemporaryCheckpoints() as checkpoints:
        first_df = checkpoints.store(external_df.repartition(3), replacing=external_df)
        (first_dir,) = checkpoints._written.values()
        second_df = checkpoints.store(first_df.distinct(), replacing=first_df)
        (second_dir,) = checkpoints._written.values()
        assert second_df.count() == 10 and not storage.exists(spark, first_dir)
    assert external_df.count() == 10 and not storage.exists(spark, second_dir)

"""Scratch space and concurrent actions."""

import time
from unittest import mock

import pytest

from closebell.workspace import (
    materialize,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def make_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert new_scratch_path(spark, "lake").startswith("hdfs:///shared/lake-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(make_session("yarn", None))


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(3).selectExpr("java_method('java.util.UUID', 'randomUUID') AS id")
    )
    assert df.collect() == df.filter("id IS NOT NULL").collect()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed

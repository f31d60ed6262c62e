"""Tests for the temporary paths used to store intermediate results."""

from types import SimpleNamespace

import pytest

from readloom.workspace import new_temp_path


def fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_temp_paths_are_unique_and_under_shared_checkpoint_dir():
    spark = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_temp_path(spark, "job")
    second = new_temp_path(spark, "job")
    assert first.startswith("hdfs:///shared/job-") and first != second


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(fake_cluster_session({}), "job")

"""Tests for resolving the directory that stores intermediate results."""

from unittest.mock import Mock

import pytest

from windrow.workspace import new_job_folder, get_shared_folder


def session_without_checkpoints(master, configured_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_job_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_job_folder(spark, "job")
    assert new_job_folder(spark, "job") != new_job_folder(spark, "job")


def test_uses_checkpoint_dir_configured_after_startup():
    spark = session_without_checkpoints("yarn", "hdfs:///shared")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints(master, None))

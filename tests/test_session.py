from types import SimpleNamespace

import pytest

from gaugemill.session import new_work_dir, session_settings, get_shared_dir


def session_without_checkpoint_folder(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_work_dir_uses_configured_checkpoint_dir():
    settings = {"spark.checkpoint.dir": "hdfs://cluster.example/shared/"}
    spark, _ = session_without_checkpoint_folder("yarn", settings)
    assert new_work_dir(spark, "job").startswith("hdfs://cluster.example/shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_temp_dir(master):
    spark, checkpoint_dirs = session_without_checkpoint_folder(master, {})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
    assert not checkpoint_dirs


def test_session_settings_restores_previous_config(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with session_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "3"]
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]

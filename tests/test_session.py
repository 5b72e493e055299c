"""The shared work folder comes from the session, and a cluster must name one."""

import pytest

from reelhouse.session import new_run_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """Stands in for a session on a master that this machine cannot start."""

    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint_dir)


def test_cluster_session_without_checkpoint_dir_is_refused():
    with pytest.raises(ValueError):
        work_root(_Session("spark://cluster:7077"))


def test_cluster_session_uses_the_named_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert work_root(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.getCheckpointDir() == "hdfs://nn/shared/ckpt/"
    first, second = new_run_dir(session, "job"), new_run_dir(session, "job")
    assert first.startswith("hdfs://nn/shared/ckpt/reelhouse-runs/job-") and first != second


def test_local_session_without_a_folder_gets_a_private_one():
    session = _Session("local[2]")
    root = work_root(session)
    assert session.sparkContext.getCheckpointDir() == root

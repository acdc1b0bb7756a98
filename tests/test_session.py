"""The shared folder: taken from the session, never a machine-local folder on a cluster."""

import pytest

from orderlens.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, folder):
        self.checkpoint_dir = folder


class _Session:
    """Stands in for a session: only the conf and context calls the function makes."""

    def __init__(self, master, conf=(), checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, checkpoint_dir)


def test_configured_folder_is_used_as_given():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert shared_dir(s) == "hdfs:///shared/ckpt"
    assert shared_dir(_Session("yarn", checkpoint_dir="s3a://bucket/ckpt")) == "s3a://bucket/ckpt"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("spark://master:7077"))


def test_local_session_gets_one_private_folder():
    s = _Session("local[2]")
    first = shared_dir(s)
    assert shared_dir(s) == first and s.sparkContext.getCheckpointDir() == first

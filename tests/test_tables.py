"""Where jobs put their output: the session's shared checkpoint folder."""

from __future__ import annotations

import os

import pytest

from forumlake.tables import run_all, scratch_dir, shared_dir


class _Context:
    def __init__(self, master, current=None):
        self.master, self._dir = master, current

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Session:
    """A stand-in with only what the folder lookup reads."""

    def __init__(self, master, current=None, conf=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_uses_the_configured_folder():
    s = _Session("yarn", current="hdfs:///shared/ck")
    assert shared_dir(s) == "hdfs:///shared/ck"
    a, b = scratch_dir(s, "bronze"), scratch_dir(s, "bronze")
    assert a.startswith("hdfs:///shared/ck/bronze-") and a != b


def test_reads_the_setting_when_the_context_has_none():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "s3a://bucket/ck"})
    assert shared_dir(s) == "s3a://bucket/ck"


def test_local_master_gets_a_folder_when_unset():
    s = _Session("local[4]")
    path = shared_dir(s)
    assert os.path.isdir(path) and s.sparkContext.getCheckpointDir() == path


def test_cluster_without_a_folder_fails():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://host:7077"))


def test_run_all_keeps_order_and_raises():
    assert run_all([lambda i=i: i * i for i in range(5)]) == [0, 1, 4, 9, 16]
    with pytest.raises(ZeroDivisionError):
        run_all([lambda: 1, lambda: 1 / 0])

"""Where jobs put stored tables, and the reporting instant. The sessions here are stand-ins."""

from __future__ import annotations

import pytest

from servicegrid.config import DEFAULT_AS_OF, resolve_as_of, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_configured_shared_folder_is_used_and_registered():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_dir(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.checkpoint == "hdfs://nn/shared/ckpt/"


def test_local_session_gets_a_fresh_folder():
    s = _Session("local[2]")
    path = shared_dir(s)
    assert path and s.conf.get("spark.checkpoint.dir") == path


def test_reporting_instant_resolution():
    assert resolve_as_of(_Session("local"), None) == DEFAULT_AS_OF
    assert resolve_as_of(_Session("local", {"servicegrid.asOf": "2027-01-01 00:00:00"})) == "2027-01-01 00:00:00"
    assert resolve_as_of(_Session("local"), "2026-01-02 03:04:05") == "2026-01-02 03:04:05"

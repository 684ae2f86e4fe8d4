"""Where jobs write: the shared folder comes from the session's settings."""

from types import SimpleNamespace

import pytest

from ekonomi.session import shared_dir, work_dir


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master, self._dir = master, checkpoint

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


def _session(master, setting=None, checkpoint=None):
    # A stand-in with only the attributes the folder choice reads.
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: setting or default),
                           sparkContext=_Context(master, checkpoint))


def test_setting_is_used_and_registered():
    s = _session("spark://cluster:7077", setting="/shared/ckpt/")
    assert shared_dir(s) == "/shared/ckpt"
    assert s.sparkContext.getCheckpointDir() == "/shared/ckpt/"
    a, b = work_dir(s, "job"), work_dir(s, "job")
    assert a.startswith("/shared/ckpt/ekonomi/job/") and a != b


def test_cluster_without_setting_is_an_error():
    with pytest.raises(ValueError):
        shared_dir(_session("yarn"))


def test_local_without_setting_gets_a_temporary_folder():
    s = _session("local[2]")
    assert shared_dir(s) == s.sparkContext.getCheckpointDir().rstrip("/")

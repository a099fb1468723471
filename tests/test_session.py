"""Sessions that name no checkpoint folder."""

from types import SimpleNamespace

import pytest

from reelmeta.session import work_dir


class _Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master):
    def fixed(name, value):
        raise AssertionError(f"{name} can't change in a running session")
    return SimpleNamespace(sparkContext=_Context(master), conf=SimpleNamespace(get=lambda name, default: default, set=fixed))


def test_a_local_session_gets_a_folder_and_a_cluster_must_name_one():
    local = _session("local[2]")
    folder = work_dir(local)
    assert folder and work_dir(local) == folder
    with pytest.raises(RuntimeError):
        work_dir(_session("spark://cluster"))

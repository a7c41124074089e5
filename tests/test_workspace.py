import pytest

from tripflow.sources.workspace import run_folder, shared_root


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, value=None):
        self.master = master
        self.folder = value
        self._conf = _Conf(value)

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Made-up stand-in for a session, exposing only what the work-folder logic reads."""

    def __init__(self, master, value=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master, value)


def test_configured_shared_folder_is_used():
    assert shared_root(_Session("yarn", "hdfs://nn/shared/checkpoints/")) == "hdfs://nn/shared/checkpoints"


def test_local_session_without_setting_gets_its_own_folder():
    session = _Session("local[4]")
    first = shared_root(session)
    assert first and session.sparkContext.getCheckpointDir() == first
    assert shared_root(session) == first
    assert run_folder(session, "job").startswith(f"{first}/tripflow/job-")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("yarn"))

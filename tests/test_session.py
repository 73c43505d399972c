from types import SimpleNamespace

import pytest

from storehouse.session import shared_root


def _session(master):
    folders = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=folders.append)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context), folders


def test_a_local_session_gets_a_temporary_folder():
    for master in ("local", "local[4]"):
        session, folders = _session(master)
        assert [shared_root(session)] == folders


def test_a_cluster_must_name_a_shared_folder():
    for master in ("yarn", "k8s://host", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_root(_session(master)[0])

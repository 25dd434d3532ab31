from types import SimpleNamespace

import pytest

from blotter.runtime import workspace


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession, since tests cannot start a cluster."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_output_defaults_to_unique_subfolder_of_shared_folder():
    session = make_stub_session("yarn", "hdfs://cluster/shared/")
    first = workspace.resolve_output_folder(session)
    second = workspace.resolve_output_folder(session)
    assert first != second
    assert first.startswith("hdfs://cluster/shared/blotter-")
    assert (
        workspace.resolve_output_folder(session, "hdfs://cluster/mine")
        == "hdfs://cluster/mine"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.resolve_shared_folder(make_stub_session(master))


def test_local_session_reuses_temporary_folder():
    session = make_stub_session("local[2]")
    assert workspace.resolve_shared_folder(session) == workspace.resolve_shared_folder(
        session
    )

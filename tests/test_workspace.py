from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from replaylake.workspace import Scratch, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_scratch_cleanup_deletes_only_its_own_tables(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner_file = Path(urlsplit(inner.keep(spark.range(1)).inputFiles()[0]).path)
            assert inner_file.exists()
        assert not inner_file.exists() and outer_df.count() == 3

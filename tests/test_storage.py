"""Tests for intermediate data storage."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from tripyard import storage


def make_mock_session(master: str, shared_folder: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = shared_folder
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_root_uses_configured_folder():
    session = make_mock_session("yarn", "hdfs:///shared/")
    assert storage.get_shared_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_mock_session("yarn", None))


def test_temporary_folder_is_removed_on_error(spark):
    with pytest.raises(KeyError), storage.temporary_folder(spark, "test") as folder:
        assert folder.startswith(storage.get_shared_root(spark))
        assert storage.exists(spark, folder)
        raise KeyError
    assert not storage.exists(spark, folder)


def test_move_never_overwrites(spark, tmp_path: Path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        storage.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"

"""Test the location and cleanup of scratch storage for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from wardline.errors import ConfigurationError
from wardline.parallel import map_in_parallel
from wardline.sources.scratch import create_scratch_folder, scratch_scope, stage


def staged_file(spark):
    return Path(stage(spark.range(1)).inputFiles()[0].removeprefix("file://"))


def mock_yarn_session(spark, conf):
    """Return a mock YARN session with the given config, backed by the real session's file systems."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scope_deletes_only_files_staged_within_it_from_any_thread(spark):
    outer_file = staged_file(spark)
    with scratch_scope():
        inner_files = [
            staged_file(spark),
            *map_in_parallel(spark, staged_file, [spark, spark]),
        ]
        assert all(file.exists() for file in inner_files)
    assert outer_file.exists() and not any(file.exists() for file in inner_files)


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "theirs").touch()
    with scratch_scope():
        folder = Path(
            create_scratch_folder(
                mock_yarn_session(spark, {"spark.checkpoint.dir": str(tmp_path)})
            )
        )
        assert folder.is_dir() and folder.parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(spark):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_yarn_session(spark, {}))

"""Test the shared working directory and table overwrite safeguards."""

from types import SimpleNamespace

import pytest

from starcast.operators.tables import create_local_df
from starcast.storage import files, workspace


def make_counts_df(spark, **counts):
    return create_local_df(spark, counts.items(), "key string, n bigint")


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        workspace.get_shared_dir(spark) in path for path in materialized_df.inputFiles()
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_overwrite_replaces_table_but_rejects_dir_with_unrelated_files(spark, tmp_path):
    workspace.overwrite_table(spark.range(9), str(tmp_path))
    assert workspace.overwrite_table(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        workspace.overwrite_table(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()

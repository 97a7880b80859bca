"""Tests for the temporary workspace and Spark session helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from proxylake.session import defaulting, run_concurrently
from proxylake.workspace import (
    SHARED_FOLDER_SETTING,
    Workspace,
    materialize,
    get_shared_folder,
)


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_when_not_configured():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_deletes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with Workspace(spark, "trial", parent=str(tmp_path)) as workspace:
        workspace.materialize(spark.range(1))
        with pytest.raises(ValueError, match="leads out"):
            workspace.remove("inner/../../neighbour")
        assert Path(workspace.path()).exists()
    assert [entry.name for entry in tmp_path.iterdir()] == ["neighbour"]


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [0, 1, 2], lambda divisor: results.append(2 // divisor))
    assert sorted(results) == [1, 2]


def test_config_defaults_apply_only_to_unset_keys_and_are_removed_on_exit(spark):
    session = spark.newSession()
    session.conf.set("trial.chosen", "own")
    with defaulting(session, {"trial.chosen": "default", "trial.open": "default"}):
        assert (session.conf.get("trial.chosen"), session.conf.get("trial.open")) == (
            "own",
            "default",
        )
    assert (session.conf.get("trial.chosen"), session.conf.get("trial.open", None)) == (
        "own",
        None,
    )

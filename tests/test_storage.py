"""Tests for staging intermediate results in the shared checkpoint directory and for cleanup in long-running jobs."""

from types import SimpleNamespace

import pytest

from docviews.session import side_by_side
from docviews.storage import (
    SHUFFLE_CLEANUP_SETTING,
    delete_staged,
    dropping_shuffles,
    exists,
    list_names,
    scratch_folder,
    get_checkpoint_root,
    stage,
    stage_with_cleanup,
)


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_root_uses_configured_dir():
    assert (
        get_checkpoint_root(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn"))


def test_local_session_reuses_default_checkpoint_root():
    session = make_stub_session("local[2]")
    assert get_checkpoint_root(session) == get_checkpoint_root(session)


def test_scratch_folder_deletes_only_data_staged_by_its_threads(spark):
    outer_df = stage(spark.range(3))
    with pytest.raises(InterruptedError), scratch_folder(spark):
        staged_paths = side_by_side(
            spark, lambda n: stage(spark.range(n)).inputFiles()[0], [1, 2]
        )
        assert all(exists(spark, path) for path in staged_paths)
        raise InterruptedError
    assert not any(exists(spark, path) for path in staged_paths)
    assert outer_df.count() == 3


def test_delete_staged_removes_only_auto_generated_paths(spark, tmp_path):
    auto_path_df = stage(spark.range(3))
    explicit_path_df = stage(spark.range(3), f"{tmp_path}/named")
    paths = [df.inputFiles()[0] for df in (auto_path_df, explicit_path_df)]
    delete_staged(
        auto_path_df, explicit_path_df, spark.read.parquet(f"{tmp_path}/named")
    )
    assert [exists(spark, path) for path in paths] == [False, True]


def test_stage_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_paths = []

    def compute():
        intermediate_df = stage(spark.range(3))
        intermediate_paths.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert stage_with_cleanup(spark, compute).count() == 2
    assert intermediate_paths and not any(
        exists(spark, path) for path in intermediate_paths
    )


def test_dropping_shuffles_restores_session_config_after_failure(spark):
    session = spark.newSession()
    with pytest.raises(InterruptedError), dropping_shuffles(session):
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        raise InterruptedError
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_list_names_handles_special_characters(spark, tmp_path):
    names = {"full=1", "a,b", "{c}", "d e"}
    for name in names:
        (tmp_path / "x, y" / name).mkdir(parents=True)
    assert set(list_names(spark, f"{tmp_path}/x, y")) == names

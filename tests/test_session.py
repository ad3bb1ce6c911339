"""Tests that intermediate data is written to storage shared by all executors."""

from __future__ import annotations

from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest

from roomtally.session import (
    CHECKPOINT_DIR_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    checkpoint,
    materialize,
    run_concurrently,
    scratch_dir,
    shared_dir,
)
from tests.support import assert_rows, session_with


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = session_with(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(CHECKPOINT_DIR_SETTING, str(tmp_path))
    scratch_dirs = {Path(scratch_dir(session)) for _ in range(2)}
    assert scratch_dirs == set(tmp_path.iterdir()) and len(scratch_dirs) == 2


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        shared_dir(session)


def test_checkpoint_is_unaffected_by_source_overwrite(spark, tmp_path):
    source = str(tmp_path / "numbers")
    spark.range(2).write.parquet(source)
    checkpointed_df = checkpoint(spark.read.parquet(source))
    spark.range(5).write.parquet(source, mode="overwrite")
    assert_rows(checkpointed_df, [(0,), (1,)])


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, [fail, lambda: failed.wait(10) and finished.set()])
    assert finished.is_set()
    assert run_concurrently(spark, [spark.range(1).count, spark.range(2).count]) == [
        1,
        2,
    ]


def test_materialize_writes_to_shared_dir_and_preserves_session_config(spark):
    session = session_with(spark, {SHUFFLE_CLEANUP_SETTING: "false"})
    counts = session.range(10).selectExpr("id % 2 AS odd").groupBy("odd").count()
    for materialized_df in run_concurrently(session, [lambda: materialize(counts)] * 4):
        assert_rows(materialized_df, [(0, 5), (1, 5)])
        assert all(
            Path(shared_dir(session)).name in path
            for path in materialized_df.inputFiles()
        )
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"

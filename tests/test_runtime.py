from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tripmill.runtime import (
    Scratch,
    default_settings,
    materialize,
    shared_folder,
    run_concurrently,
    unsorted_writes,
)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(shared_folder(spark).removeprefix("file:") in file for file in files)


def test_scratch_context_deletes_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_files = [
            Path(urlparse(file).path)
            for file in scratch.hold(spark.range(3)).inputFiles()
        ]
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)
    assert materialized_df.count() == 3


def test_scratch_tables_respect_max_files(spark):
    with Scratch(spark) as scratch:
        scratch.max_files = 2
        scratch_df = scratch.hold(spark.range(0, 100, numPartitions=10))
        assert (len(scratch_df.inputFiles()), scratch_df.count()) == (2, 100)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]


def test_settings_nest_and_are_restored(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with default_settings(spark, {key: "5"}):
        with default_settings(spark, {key: "6"}):
            assert spark.conf.get(key) == "5"
        with default_settings(spark, {}, {key: "7"}):
            assert spark.conf.get(key) == "7"
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_unsorted_writes_resets_after_last_context_exits_and_respects_session_config(
    spark,
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        stack.enter_context(unsorted_writes(spark))
        with unsorted_writes(spark):
            stack.close()
            assert int(spark.conf.get(key)) > 0
    assert spark.conf.get(key, None) is None
    with default_settings(spark, {key: "3"}):
        with unsorted_writes(spark):
            assert spark.conf.get(key) == "3"
        assert spark.conf.get(key) == "3"

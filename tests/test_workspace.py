"""Tests for cleanup after materializing intermediate tables."""

import time
from pathlib import Path

from simrec.workspace import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark) -> set[Path]:
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    files_before = shuffle_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    materialized_df = materialize(spark.range(1_000).repartition(3))
    deadline = time.monotonic() + 3
    while shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not shuffle_files(spark) - files_before
    assert (
        spark.conf.get(SHUFFLE_CLEANUP) == original_setting
        and materialized_df.count() == 1_000
    )

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from simrec.concurrency import run_concurrently
from simrec.workspace import materialize, get_shared_folder, short_lived_tables
from tests.support import make_df, collect_sorted

ID_VALUE_SCHEMA = "id BIGINT, value BIGINT"


def local_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_failed_transaction_rolls_back_and_removes_staged_files(spark, store):
    with store.change() as change:
        change.replace_all(a=spark.range(1), b=spark.range(2))
    with pytest.raises(RuntimeError), store.change() as change:
        change.replace("a", spark.range(10))
        change.note("half", True)
        assert store.read("a").count() == 1
        raise RuntimeError("stopped between two tables")
    assert (store.read("a").count(), store.read("b").count()) == (1, 2)
    assert (store.version, store.note("half"), store.stale_folders()) == (1, None, [])


def test_replace_preserves_existing_files(spark, store):
    with store.change() as change:
        previous_df = change.replace("a", spark.range(3))
    unmanaged_dir = Path(store.path, "reports", "v2-final")
    unmanaged_dir.mkdir(parents=True)
    with store.change() as change:
        change.replace("a", spark.range(5))
    assert (previous_df.count(), store.read("a").count()) == (3, 5)
    assert unmanaged_dir.exists()
    (stale_dir,) = store.stale_folders()
    assert Path(urlparse(stale_dir).path) == local_files(previous_df)[0].parent


def test_only_large_upserts_rewrite_base_files(spark, store):
    large_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS value")
    with store.change() as change:
        base_files = set(change.replace("t", large_df).inputFiles())
    with store.change() as change:
        change.upsert(
            "t",
            make_df(spark, [(-1, 1), (0, 1)], ID_VALUE_SCHEMA),
            ["id"],
            delete=spark.range(1, 3),
        )
    with store.change() as change:
        change.upsert("t", make_df(spark, [(0, 2), (1, 2)], ID_VALUE_SCHEMA), ["id"])
    assert collect_sorted(store.read("t").where("id < 3")) == [(-1, 1), (0, 2), (1, 2)]
    assert base_files < set(store.read("t").inputFiles())
    with store.change() as change:
        change.upsert("t", large_df.where("id > 2"), ["id"])
    assert collect_sorted(store.read("t").where("id < 3")) == [(-1, 1), (0, 2), (1, 2)]
    assert store.read("t").count() == 20_000
    assert not base_files & set(store.read("t").inputFiles())


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("simrec.sources.store.MERGE_FOLDERS", 2)
    for n in range(5):
        with store.change() as change:
            change.append("t", spark.range(n, n + 1))
    assert collect_sorted(store.read("t")) == [(n,) for n in range(5)]
    assert len(store.describe()["tables"]["t"]) == 2


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_writer:
        with store.change() as fast_writer:
            fast_writer.note("winner", "fast")
        slow_writer.note("winner", "slow")
    assert store.note("winner") == "fast"


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("a")


def test_materialize_uses_shared_directory_and_temporary_tables_are_cleaned_up(spark):
    retained_df = materialize(spark.range(2))
    with short_lived_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert temp_df.count() == 3
    root = Path(urlparse(get_shared_folder(spark)).path)
    assert all(
        file.exists() and file.is_relative_to(root) for file in local_files(retained_df)
    )
    assert not any(file.exists() for file in local_files(temp_df))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"

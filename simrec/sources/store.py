"""A versioned result store with atomic multi-table commits.

Every write goes to a new subfolder. A small JSON manifest in `_commits`, written last, lists the
active subfolders. Readers use the latest manifest, so they never see partial writes, and a
DataFrame read before a commit remains valid after it. A store supports only one writer at a time.
"""

import copy
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substring
from pyspark.sql.types import StructType

from simrec.concurrency import run_concurrently
from simrec.operators.key_filter import split_by_bloom_filter
from simrec.sources.filesystem import TAG_DIGITS, HadoopPath, ManagedFolder
from simrec.workspace import PARQUET_OPTIONS, materialize

# Rewrite a table once its cumulative patch bytes exceed this fraction of its base size.
REWRITE_FRACTION = 0.5
# Number of appended folders at one level that are compacted into one folder at the next level.
MERGE_FOLDERS = 16


class Store:
    """Named Parquet tables and JSON metadata (notes) under one root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = 0

    @property
    def version(self) -> int:
        """The number of changes committed so far."""
        return self._current()["version"]

    def has(self, name: str) -> bool:
        return name in self._current()["tables"]

    def read(self, name: str) -> DataFrame:
        return self._rows(self._entry(name))

    def note(self, name: str, default: Any = None) -> Any:
        return self._current()["notes"].get(name, default)

    def describe(self) -> dict[str, Any]:
        """Return the version, each table's folders, the notes and the stale folders."""
        manifest = self._current()
        table_folders = {
            name: [f"{self.path}/{folder}" for folder in _get_entry_folders(entry)]
            for name, entry in manifest["tables"].items()
        }
        return {
            **manifest,
            "tables": table_folders,
            "stale_folders": self.stale_folders(),
        }

    def stale_folders(self) -> list[str]:
        """List superseded or uncommitted subfolders, including those still being written.

        The store's owner decides when to delete them.
        """
        entries = self._current()["tables"].values()
        active_folders = {
            folder for entry in entries for folder in _get_entry_folders(entry)
        }
        all_paths = HadoopPath(
            self.spark, f"{self.path}/*/v[0-9]*-{'[0-9a-f]' * TAG_DIGITS}"
        ).matches()
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-2:]) not in active_folders
        ]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""
        change = Change(self, self._current())
        try:
            yield change
        except BaseException:
            change._discard()
            raise
        change._publish()

    def _current(self) -> dict:
        """Load the latest manifest.

        Commits are listed only until one is found; later calls probe forward from the last seen.
        """
        version = self._last_seen
        if not version:
            latest_commit = HadoopPath(
                self.spark, f"{self.path}/_commits/*.json"
            ).last_match()
            if latest_commit is None:
                return {"version": 0, "tables": {}, "notes": {}}
            version = int(latest_commit.removesuffix(".json").rpartition("/")[2])
        while self._commit(version + 1).exists():
            version += 1
        self._last_seen = version
        return json.loads(self._commit(version).read_text())

    def _commit(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{version:012d}.json")

    def _entry(self, name: str) -> dict:
        entry = self._current()["tables"].get(name)
        if entry is None:
            raise FileNotFoundError(f"{self.path} holds no complete '{name}'")
        return entry

    def _rows(self, entry: dict, filtered: bool = False) -> DataFrame:
        base = self._scan(entry["folders"], StructType.fromJson(entry["schema"]))
        if "patch" not in entry:
            return base
        patch = self._patch(entry)
        if filtered:
            candidates, unmatched = split_by_bloom_filter(base, patch, entry["key"])
            # Use a left join because the optimizer would push an anti join below the Bloom filter.
            joined = candidates.join(
                patch.select(*entry["key"], "_deleted"), entry["key"], "left"
            )
            unchanged = (
                joined.where("_deleted IS NULL").select(base.columns).union(unmatched)
            )
        else:
            unchanged = base.join(patch, entry["key"], "left_anti").select(base.columns)
        return unchanged.unionByName(patch.where(~col("_deleted")).drop("_deleted"))

    def _patch(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"]).add("_deleted", "boolean")
        return self._scan([entry["patch"]], schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Change:
    """A transaction that stages the writes for the next version of a store."""

    def __init__(self, store: Store, manifest: dict):
        self._store = store
        self._before = manifest
        self._version = manifest["version"] + 1
        self._tables = copy.deepcopy(manifest["tables"])
        self._notes = copy.deepcopy(manifest["notes"])
        self._made: list[ManagedFolder] = []

    def has(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        if name not in self._tables:
            raise FileNotFoundError(f"{self._store.path} holds no complete '{name}'")
        return self._store._rows(self._tables[name])

    def extract(self, name: str, *columns: str) -> DataFrame:
        """Materialize selected columns. A Bloom filter avoids shuffling most unpatched rows."""
        return materialize(
            self._store._rows(self._tables[name], filtered=True).select(*columns)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return it as read back from storage."""
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": [self._write(name, df)],
        }
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return run_concurrently(self._store.spark, *writes)

    def append(self, name: str, df: DataFrame, folder_per: str | None = None) -> None:
        """Append rows, optionally partitioned by the column `folder_per`.

        Folders are compacted so that about log n remain after n appends.
        """
        entry = self._tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "folders": []}
        )
        if "patch" in entry:
            raise ValueError(f"'{name}' is kept by key; use upsert")
        folders = entry["folders"]
        folders.append(self._write(name, df, folder_per))
        entry["appends"] = writes_at_level = entry.get("appends", 0) + 1
        while writes_at_level % MERGE_FOLDERS == 0:
            to_compact = self._store._rows(
                {**entry, "folders": folders[-MERGE_FOLDERS:]}
            )
            folders[-MERGE_FOLDERS:] = [self._write(name, to_compact, folder_per)]
            writes_at_level //= MERGE_FOLDERS

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        delete: DataFrame | None = None,
    ) -> None:
        """Delete the keys in `delete`, then upsert `df` on `key_cols`, which must be non-null.

        Changes accumulate in a merge-on-read patch to limit write amplification for small batches.
        """
        key_cols = list(key_cols)
        if name not in self._tables:
            self.replace(name, df)
            return
        entry = self._tables[name]
        patch = df.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*key_cols, lit(True).alias("_deleted"))
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        if "patch" in entry:
            patch = (
                self._store._patch(entry)
                .join(patch, key_cols, "left_anti")
                .unionByName(patch)
            )
        entry.update(key=key_cols, patch=self._write(name, patch))
        entry["patched_bytes"] = entry.get("patched_bytes", 0) + self._size(
            [entry["patch"]]
        )
        if entry["patched_bytes"] > REWRITE_FRACTION * self._size(entry["folders"]):
            self.replace(name, self._store._rows(entry, filtered=True))

    def snapshot(self, name: str, snapshot_name: str) -> None:
        """Snapshot the table's current state as `snapshot_name` without copying any files."""
        self._tables[snapshot_name] = copy.deepcopy(self._tables[name])

    def note(self, name: str, value: Any) -> None:
        self._notes[name] = value

    def _new_folder(self, name: str) -> str:
        parent = f"{self._store.path}/{name}"
        folder = ManagedFolder(self._store.spark, parent, f"v{self._version}")
        self._made.append(folder)
        return f"{name}/{folder.name}"

    def _write(self, name: str, df: DataFrame, folder_per: str | None = None) -> str:
        folder = self._new_folder(name)
        writer = df.write
        if folder_per:
            # Keep the original column in the files, since not every value is a valid folder name.
            partition_value = regexp_replace(
                substring(folder_per, -100, 100), r"[^\w.-]", "_"
            )
            writer = df.withColumn("of", partition_value).write.partitionBy("of")
        writer.options(**PARQUET_OPTIONS).parquet(f"{self._store.path}/{folder}")
        return folder

    def _size(self, folders: Sequence[str]) -> int:
        store = self._store
        return sum(
            HadoopPath(store.spark, f"{store.path}/{folder}").size()
            for folder in folders
        )

    def _discard(self) -> None:
        for folder in self._made:
            folder.remove()

    def _publish(self) -> None:
        if (self._tables, self._notes) == (
            self._before["tables"],
            self._before["notes"],
        ):
            return
        manifest = {
            "version": self._version,
            "tables": self._tables,
            "notes": self._notes,
        }
        self._store._commit(self._version).create_text(json.dumps(manifest))


def _get_entry_folders(entry: dict) -> list[str]:
    return entry["folders"] + ([entry["patch"]] if "patch" in entry else [])

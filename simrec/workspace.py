"""Materialization of intermediate tables in the cluster's shared folder.

Results that are read more than once are written there as Parquet. This lets them survive executor
loss, truncates their lineage, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from simrec.sources.filesystem import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Long IDs repeat. With this row limit and dictionary size, each file stores each ID only once.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1_000_000,
    "parquet.dictionary.page.size": 8 * 2**20,
}

_application_scratch: dict[str, ManagedFolder] = {}
_application_lock = threading.Lock()
_block_scratch: ContextVar[ManagedFolder | None] = ContextVar(
    "block_scratch", default=None
)
# Per session: the number of active writes, and the shuffle cleanup setting to restore afterwards.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="simrec-"))
    return context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable MLlib checkpointing to the shared folder, even if it was configured after startup."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder, for output that outlives the application."""
    return str(_create_managed_folder(spark, label))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path scoped to the enclosing `short_lived_tables` block or the application."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping = PARQUET_OPTIONS,
) -> DataFrame:
    """Write `rows` to a scratch path and read them back in `spark` (default: their own session)."""
    spark = spark or rows.sparkSession
    return _write_and_reload(spark, _get_scratch_folder(spark), rows, options)


@contextmanager
def short_lived_tables(
    spark: SparkSession, options: Mapping = PARQUET_OPTIONS
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's materialized tables on exit, to bound storage in long-running jobs.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    materialize_fn = partial(
        _write_and_reload, spark, _get_scratch_folder(spark), options=options
    )
    folder = _create_managed_folder(spark, "scratch")
    token = _block_scratch.set(folder)
    try:
        yield materialize_fn
    finally:
        _block_scratch.reset(token)
        folder.remove()


class RollingTable:
    """Materialized state of an iterative algorithm. Only the latest version is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as the new version. It stays readable until the next call returns."""
        folder = ManagedFolder(
            self._spark, str(_get_scratch_folder(self._spark)), "state"
        )
        materialized_df = _write_and_reload(self._spark, folder, rows, PARQUET_OPTIONS)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df


def _write_and_reload(
    spark: SparkSession, folder: ManagedFolder, rows: DataFrame, options: Mapping
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends rather than on garbage collection."""
    with _active_writes_lock:
        num_writes, saved_conf = _active_writes.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        _active_writes[spark] = num_writes + 1, saved_conf
    try:
        yield
    finally:
        with _active_writes_lock:
            num_writes, saved_conf = _active_writes.pop(spark)
            if num_writes > 1:
                _active_writes[spark] = num_writes - 1, saved_conf
            else:
                spark.conf.set(SHUFFLE_CLEANUP, saved_conf)


def _get_scratch_folder(spark: SparkSession) -> ManagedFolder:
    if folder := _block_scratch.get():
        return folder
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_scratch:
            _application_scratch[app_id] = _create_managed_folder(spark, "scratch")
            _application_scratch[app_id].remove_at_exit()
    return _application_scratch[app_id]


def _create_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/simrec", label)

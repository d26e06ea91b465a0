"""Incremental, resumable batch scoring of test files against a stored user model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from simrec.functions.measures import rmse
from simrec.jobs.ingest import load_lines, quarantine
from simrec.operators.parsing import parse_lines, rejected_rows, typed_rows
from simrec.operators.ranking import add_row_numbers
from simrec.operators.ratings import clean_ratings
from simrec.operators.user_cf import UserModel
from simrec.sources.lines import read_lines, require_inputs
from simrec.sources.store import Store
from simrec.workspace import materialize, short_lived_tables

log = logging.getLogger(__name__)


def score_pending_files(
    store: Store,
    train_path: str,
    test_path: str,
    max_files: int | None = None,
    files_per_commit: int = 1_000,
) -> int:
    """Score up to `max_files` pending test files in path order and return how many remain.

    The model is trained on the first run only. A file's predictions are committed atomically with
    its completion record, so a run can be killed at any time: partial writes are never read, and
    the affected files are rescored. Files are identified by their full path.
    """
    require_inputs(store.spark, test_path)
    model = _load_or_train_model(store, train_path)
    lines = read_lines(store.spark, test_path, with_path=True)
    pending = lines.select("file_path").distinct()
    if store.has("finished_files"):
        pending = pending.join(store.read("finished_files"), "file_path", "left_anti")
    pending = add_row_numbers(pending, ["file_path"], "turn")
    num_pending = pending.count()
    num_to_score = num_pending if max_files is None else min(num_pending, max_files)
    if not num_to_score and not store.has("predictions"):
        _score_and_commit(store, model, lines.limit(0))
    for first in range(0, num_to_score, files_per_commit):
        last = min(first + files_per_commit, num_to_score) - 1
        batch_files = pending.where(col("turn").between(first, last))
        _score_and_commit(
            store, model, lines.join(batch_files, "file_path", "left_semi")
        )
        log.info("scored %s of %s unfinished files", last + 1, num_pending)
    return num_pending - num_to_score


def summarize_scored_files(store: Store) -> DataFrame:
    """Return the prediction count, mean prediction and RMSE for each scored file."""
    metrics = (
        store.read("predictions")
        .groupBy("file_path")
        .agg(
            count("*").alias("predictions"),
            avg("prediction").alias("mean_prediction"),
            rmse().alias("rmse"),
        )
    )
    summary = store.read("finished_files").join(metrics, "file_path", "left")
    return summary.fillna(0, ["predictions"])


def _load_or_train_model(store: Store, train_path: str) -> UserModel:
    if not store.has("links"):
        require_inputs(store.spark, train_path)
        train = load_lines(store.spark, train_path)
        with store.change() as txn:
            txn.note("train_lines", quarantine(txn, "train", train))
            UserModel.fit(materialize(clean_ratings(typed_rows(train)))).save(txn)
    return UserModel.load(store)


def _score_and_commit(store: Store, model: UserModel, lines: DataFrame) -> None:
    with short_lived_tables(store.spark), store.change() as txn:
        parsed = materialize(parse_lines(lines))
        txn.append(
            "predictions", model.predict(typed_rows(parsed)), folder_per="file_name"
        )
        txn.append("test_rejected", rejected_rows(parsed))
        txn.append("finished_files", parsed.select("file_path", "file_name").distinct())

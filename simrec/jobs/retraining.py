"""Periodic retraining and rescoring of the user model, checkpointed after each stage."""

import logging

from pyspark.sql import DataFrame

from simrec.jobs.refresh import merge_feed, store_ratings
from simrec.operators.evaluation import error_summary
from simrec.operators.ratings import RATING_KEY
from simrec.operators.user_cf import UserModel
from simrec.sources.store import Change, Store
from simrec.workspace import materialize, short_lived_tables

log = logging.getLogger(__name__)

STAGES = ("merge", "train", "score")

_REQUEST = ["line_no", *RATING_KEY, "stars"]


def initialize_store(store: Store, ratings: DataFrame, holdout: DataFrame) -> None:
    """Load exported ratings and save the initial model and predictions. No-op if already done."""
    if store.has("predictions"):
        return
    with short_lived_tables(store.spark), store.change() as txn:
        model = UserModel.fit(store_ratings(txn, ratings))
        model.save(txn)
        predictions = model.predict(holdout).select(*_REQUEST, "prediction")
        txn.note("rmse", _rmse(txn.replace("predictions", predictions)))


def retrain(
    store: Store, feed: DataFrame, run_id: str, until: str = STAGES[-1]
) -> dict:
    """Merge the feed, retrain the model and update predictions, stopping after stage `until`.

    Each stage's output is committed atomically with its checkpoint, so rerunning with the same
    `run_id` resumes after the last completed stage. The returned progress contains the completed
    stages, `rmse_before` and, once scoring is done, `rmse_after`. The predictions from before the
    run remain available in the "previous_predictions" snapshot.
    """
    if until not in STAGES:
        raise ValueError(f"until must be one of {STAGES}, not {until!r}")
    progress = store.note("refresh", {})
    if progress.get("run_id") != run_id:
        progress = {"run_id": run_id, "finished": [], "rmse_before": store.note("rmse")}
    for stage in STAGES[len(progress["finished"]) : STAGES.index(until) + 1]:
        with short_lived_tables(store.spark), store.change() as txn:
            if stage == "merge":
                txn.snapshot("predictions", "previous_predictions")
                merge_feed(txn, feed)
            elif stage == "train":
                ratings = materialize(
                    store.read("ratings").select(*RATING_KEY, "stars")
                )
                UserModel.fit(ratings).save(txn)
            else:
                progress["rmse_after"] = _rescore(txn, UserModel.load(store))
            progress["finished"].append(stage)
            txn.note("refresh", progress)
        log.info("refresh: %s", progress)
    return progress


def _rescore(txn: Change, model: UserModel) -> float | None:
    """Upsert the predictions that changed and return the new RMSE."""
    stored = txn.read("predictions").withColumnRenamed("prediction", "stored")
    changed = (
        model.predict(stored)
        .where("prediction != stored")
        .select(*_REQUEST, "prediction")
    )
    txn.upsert("predictions", materialize(changed), ["line_no"])
    rmse = _rmse(txn.read("predictions"))
    txn.note("rmse", rmse)
    return rmse


def _rmse(predictions: DataFrame) -> float | None:
    return error_summary(predictions).first().rmse

"""Tests for batch job idempotency and recovery from failures or stops, on synthetic rating files."""

import json
import math
from pathlib import Path

import pytest

from simrec import cli
from simrec.jobs import retraining, scoring
from simrec.operators.ratings import clean_ratings
from simrec.plans import inputs, sql
from simrec.plans.streams import STREAM_SIMILAR_PAIRS_SQL
from simrec.plans.updates import (
    MERGE_RATING_FEED_SQL,
    REFRESH_USER_NEIGHBOURS_SQL,
    retrain_and_rescore,
)
from simrec.sources.store import Change, Store
from simrec.sources.tables import read_table
from tests.support import assert_tables_equal, collect_sorted, parametrize_runs

TRAIN_CSV = """user_id, business_id, stars
u1,i1,1\nu1,i2,3\nu1,i3,4\nu2,i1,4\nu2,i2,2\nu2,i3,5\nu2,i4,4\nbroken
u3,i1,1\nu3,i2,5\nu3,i4,2\nu4,i1,5\nu4,i2,1\nu4,i4,5\nu1,i1,5\nu1,i1,n/a
"""
TEST_CSV_FILES = {
    "a.csv": "user_id,business_id,stars\nu1,i4,5\n",
    "b.csv": "oops\n",
    "c.csv": "new,i1,3\n",
}
KNOWN_LINES_SQL = f"""WITH {sql.RATINGS_FROM_LINES} SELECT line_no, user_id, business_id, stars
FROM held_out SEMI JOIN ratings a USING (user_id) SEMI JOIN ratings b USING (business_id)"""


class SimulatedCrash(Exception):
    pass


def kill(*_):
    raise SimulatedCrash


@pytest.fixture
def files(tmp_path) -> tuple[str, str]:
    (tmp_path / "train.csv").write_text(TRAIN_CSV)
    (tmp_path / "test").mkdir()
    for name, text in TEST_CSV_FILES.items():
        (tmp_path / "test" / name).write_text(text)
    return str(tmp_path / "train.csv"), str(tmp_path / "test")


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args) -> dict:
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.fixture
def train_and_feed(spark, odd_data):
    return read_table(spark, odd_data, "train_ratings"), read_table(
        spark, odd_data, "rating_feed"
    )


def read_csv_lines(output_dir: str) -> list[str]:
    """Return a single header followed by the data lines of all part files in filename order."""
    parts = [
        file.read_text().splitlines()
        for file in sorted(Path(output_dir).glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def apply_out_of_order_and_replay(store: Store, update_fn, feed_df) -> None:
    """Apply later events before earlier ones, then assert that replaying the feed is a no-op."""
    for batch_df in (
        feed_df.where("event_id > 5000"),
        feed_df.where("event_id <= 5000"),
        feed_df,
    ):
        version = store.version
        with store.change() as change:
            update_fn(change, batch_df)
    assert store.version == version


def test_similar_pairs_output_is_sorted_and_replaced_on_rerun(
    spark, command, files, store
):
    first_report = command("similar", files[0], store.path, "--search", "exact")
    assert read_csv_lines(store.path) == [
        "business_id_1, business_id_2, similarity",
        *["i1,i2,1.0", "i1,i3,0.5", "i1,i4,0.75", "i2,i3,0.5", "i2,i4,0.75"],
    ]
    assert (first_report["lines"]["ok"], first_report["lines"]["few_fields"]) == (15, 1)
    second_report = command("similar", files[0], store.path, "--threshold", 0.9)
    output_df = spark.read.csv(store.path, header=True, recursiveFileLookup=True)
    assert collect_sorted(output_df) == [("i1", "i2", "1.0")]
    assert command("show", store.path)["notes"]["report"] == second_report
    (superseded_dir,) = Path(store.path).glob("_superseded/*")
    metrics = command("compare", store.path, superseded_dir)
    assert (metrics["pair_precision"], metrics["pair_recall"]) == (1, 0.2)


def test_factorization_excludes_unknown_users(command, files, store):
    report = command("predict", *files, 1, store.path)
    assert (report["test_lines"]["ok"], report["predictions"]) == (2, 1)
    assert [line[:6] for line in read_csv_lines(store.path)[1:]] == ["u1,i4,"]


def test_item_predictions_accept_min_support_and_gate_options(command, files, store):
    command("predict", *files, 3, store.path, "--min-support", 2, "--gate", "seeded")
    assert max(read_csv_lines(store.path)[1:]).startswith("u1,i4,4.3985")
    with pytest.raises(SystemExit):
        command("predict", *files, 1, store.path, "--min-support", 2)


def test_ingest_is_idempotent(command, files, store):
    for _ in range(2):
        notes = command("ingest", *files, store.path)["notes"]
    assert (store.read("train").count(), store.read("test").count()) == (14, 2)
    assert sum(notes["train_lines"].values()) == len(TRAIN_CSV.splitlines())
    assert collect_sorted(store.read("test_rejected").drop("line_no")) == [
        ("b.csv", "oops", "few_fields")
    ]


def test_cli_runs_query_by_name(command, odd_data, store):
    assert "dedupe_ratings" in command("queries")
    tables = command("query", "dedupe_ratings", odd_data, store.path)["tables"]
    assert set(tables) == {"result"}
    assert set(command("show", f"{store.path}/written")["tables"]) == {"ratings"}


def test_scoring_resumes_after_crash_without_data_loss_or_duplicates(
    files, store, monkeypatch
):
    assert scoring.score_pending_files(store, *files, max_files=1) == 2
    monkeypatch.setattr(scoring.UserModel, "fit", kill)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Change, "_publish", kill)
        scoring.score_pending_files(store, *files)
    assert store.stale_folders() and store.read("predictions").count() == 1

    assert scoring.score_pending_files(store, *files, files_per_commit=1) == 0
    version = store.version
    assert scoring.score_pending_files(store, *files) == 0 and store.version == version
    assert collect_sorted(scoring.summarize_scored_files(store).drop("file_path")) == [
        ("a.csv", 1, 4.0, 1.0),
        ("b.csv", 0, None, None),
        ("c.csv", 1, 3.5, 0.5),
    ]


def test_scores_files_with_same_name_in_different_directories(files, store, tmp_path):
    for day, text in (("day1", "u1,i4,5\n"), ("day2", "u2,i1,3\nu3,i3,1\n")):
        (tmp_path / day).mkdir()
        (tmp_path / day / "part-0.csv").write_text(text)
        assert (
            scoring.score_pending_files(store, files[0], f"{tmp_path}/day*/*.csv") == 0
        )
    summary_df = scoring.summarize_scored_files(store).select(
        "file_name", "predictions"
    )
    assert collect_sorted(summary_df) == [("part-0.csv", 1), ("part-0.csv", 2)]


def test_retraining_skips_completed_stages_on_resume(
    spark, train_and_feed, odd_data, store, monkeypatch
):
    train_df, feed_df = train_and_feed
    retraining.initialize_store(
        store, clean_ratings(train_df), inputs.held_out(spark, odd_data)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(retraining.UserModel, "predict", kill)
        retraining.retrain(store, feed_df, "march")
    assert store.note("refresh")["finished"] == ["merge", "train"]

    monkeypatch.setattr(retraining, "merge_feed", kill)
    monkeypatch.setattr(retraining.UserModel, "fit", kill)
    progress = retraining.retrain(store, feed_df, "march")
    assert progress["finished"] == list(retraining.STAGES)
    assert progress["rmse_before"] != progress["rmse_after"] == store.note("rmse")
    version = store.version
    assert (
        retraining.retrain(store, feed_df, "march") == progress
        and store.version == version
    )


@parametrize_runs(["retrain_and_rescore"], ["small"])
def test_rerunning_completed_refresh_returns_same_rows(run, spark):
    assert_tables_equal(
        retrain_and_rescore(spark, run.data_dir, run.store.path), run.table
    )

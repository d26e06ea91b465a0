"""Tests that streaming queries are independent of arrival order and recover from crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id
from simrec.operators.item_cf import ItemModel
from simrec.operators.user_cf import UserModel
from simrec.plans import inputs, streams
from simrec.sources.store import Change
from simrec.sources.tables import read_table
from simrec.streaming.prediction import start_error_monitor, start_predictions
from simrec.streaming.ratings import start_latest_ratings, start_line_ingest
from tests.support import assert_tables_equal, run_sql, sql_rows


@pytest.fixture
def run_roughly(spark, odd_data, store, tmp_path, monkeypatch):
    """Return a runner that streams a table in two out-of-order batches with injected failures.

    Duplicates of an event are split across batches. The first batch crashes before its writes
    are committed, the second just after. The query is restarted after each crash.
    """
    original_publish = Change._publish

    def crash(change: Change, after_commit: bool) -> None:
        if after_commit:
            original_publish(change)
        raise RuntimeError("crash")

    def run_with_failures(start_query, table_name: str) -> None:
        df = read_table(spark, odd_data, table_name)
        input_dir = str(tmp_path / "inbox")
        for batch_index in (0, 1):
            df.where(monotonically_increasing_id() % 2 == batch_index).write.parquet(
                input_dir, "append"
            )
            stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    Change, "_publish", lambda change: crash(change, batch_index == 1)
                )
                start_query(stream_df, store=store).awaitTermination()
            start_query(stream_df, store=store).awaitTermination()

    return run_with_failures


def assert_matches_sql(df, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert_tables_equal(df.select(expected.column_names), expected)


def test_lines_are_ingested_exactly_once(run_roughly, store, odd_data):
    run_roughly(start_line_ingest, "train_lines")
    assert_matches_sql(store.read("rows"), odd_data, streams.STREAM_INGEST_LINES_SQL)
    lines = sql_rows(
        odd_data, "FROM train_lines WHERE split_part(raw_line, ',', 1) <> 'user_id'"
    )
    assert store.read("rows").count() + store.read("rejected").count() == len(lines)


def test_late_event_does_not_overwrite_newer_event(run_roughly, store, odd_data):
    run_roughly(start_latest_ratings, "rating_feed")
    assert_matches_sql(
        store.read("current_ratings"), odd_data, streams.STREAM_LATEST_RATINGS_SQL
    )


def test_running_stream_processes_new_files_on_arrival(
    spark, store, odd_data, tmp_path
):
    feed_df = read_table(spark, odd_data, "rating_feed")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(feed_df.schema).parquet(str(input_dir))
    query = start_latest_ratings(stream_df, store, every="100 milliseconds")
    try:
        for batch_df in (feed_df.where("event_id > 5000"), feed_df):
            batch_df.write.parquet(str(input_dir), "append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert store.note("last_batch") >= 1
    assert_matches_sql(
        store.read("current_ratings"), odd_data, streams.STREAM_LATEST_RATINGS_SQL
    )


def test_daily_error_metrics_count_each_event_exactly_once(
    spark, run_roughly, store, odd_data
):
    model = UserModel.fit(inputs.ratings(spark, odd_data))
    run_roughly(partial(start_error_monitor, model=model), "rating_feed")
    assert_matches_sql(
        store.read("daily_error"), odd_data, streams.STREAM_DAILY_ERROR_SQL
    )


def test_requests_are_scored_exactly_once(spark, run_roughly, store, odd_data):
    model = ItemModel.fit(inputs.ratings(spark, odd_data))
    run_roughly(partial(start_predictions, model=model), "test_ratings")
    assert_matches_sql(
        store.read("predictions"), odd_data, streams.STREAM_ITEM_PREDICTIONS_SQL
    )


def test_backfill_resumes_after_crash_and_other_queries_cannot_reuse_store(
    spark, store, odd_data, monkeypatch
):
    original_publish = Change._publish

    def crash_in_second_batch(change: Change) -> None:
        if store.note("last_batch") == 0:
            raise RuntimeError("crash")
        original_publish(change)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Change, "_publish", crash_in_second_batch)
        streams.stream_ingest_lines(spark, odd_data, store.path)
    for _ in range(2):
        result_df = streams.stream_ingest_lines(spark, odd_data, store.path)
        assert_matches_sql(result_df, odd_data, streams.STREAM_INGEST_LINES_SQL)
    with pytest.raises(FileExistsError):
        streams.stream_latest_ratings(spark, odd_data, store.path)

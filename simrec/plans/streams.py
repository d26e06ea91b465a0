"""Streaming jobs, backfilled from the tables in a data directory.

Each query replays its source table in batches, stopping and restarting between them, and returns
the stored result. Calling it again with the same `output_path` resumes from where it stopped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from simrec.functions.hashing import HASHES_20
from simrec.jobs.refresh import store_ratings, store_signatures, store_similar_pairs
from simrec.operators.item_cf import ItemModel
from simrec.operators.ratings import clean_ratings
from simrec.operators.user_cf import UserModel
from simrec.plans import inputs, sql
from simrec.sources.store import Change, Store
from simrec.sources.tables import read_table
from simrec.streaming.prediction import start_error_monitor, start_predictions
from simrec.streaming.ratings import (
    start_latest_ratings,
    start_line_ingest,
    start_user_means,
)
from simrec.streaming.runner import replay
from simrec.streaming.similarity import start_pair_updates, start_signature_updates


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Ingest the training lines into a typed table as they arrive."""
    store = _open_store(spark, data_dir, output_path, "line_ingest")
    _backfill(start_line_ingest, store, data_dir, "train_lines")
    return store.read("rows")


STREAM_INGEST_LINES_SQL = f"""WITH {sql.parsed_lines_cte("train", "train_lines")}
SELECT line_no, file_name, user_id, business_id, stars FROM train WHERE status = 'ok'"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return the latest rating per user and business from a feed with late and duplicate events."""
    store = _open_store(spark, data_dir, output_path, "latest_ratings")
    _backfill(start_latest_ratings, store, data_dir, "rating_feed")
    return store.read("current_ratings").drop("rated_at")


STREAM_LATEST_RATINGS_SQL = f"""WITH {sql.EVENTS}
SELECT user_id, business_id, event_id, stars, versions FROM winners"""


def stream_user_means(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain the mean rating of each user in the feed as ratings are inserted and updated."""

    def set_up(change: Change) -> None:
        store_ratings(
            change, clean_ratings(read_table(spark, data_dir, "train_ratings"))
        )

    store = _open_store(spark, data_dir, output_path, "user_means", set_up)
    _backfill(start_user_means, store, data_dir, "rating_feed")
    return store.read("user_means")


STREAM_USER_MEANS_SQL = f"""WITH {sql.MERGED}
SELECT user_id, count(*) AS ratings, avg(stars) AS mean_stars
FROM merged GROUP BY user_id HAVING count(event_id) > 0"""


def stream_signatures(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return signatures of businesses rated by known users in the feed, flagging changed ones."""

    def set_up(change: Change) -> None:
        store_signatures(
            change, read_table(spark, data_dir, "train_ratings"), HASHES_20
        )

    store = _open_store(spark, data_dir, output_path, "signatures", set_up)
    _backfill(start_signature_updates, store, data_dir, "rating_feed")
    return (
        store.read("signatures")
        .where("in_feed")
        .select("business_id", "signature", "changed")
    )


STREAM_SIGNATURES_SQL = f"""WITH {sql.VISITS}, {sql.ALL_VISITS}, {sql.signatures(HASHES_20)},
{sql.signatures(HASHES_20, "later", "all_visits")}
SELECT business_id, later.signature,
    later.signature IS DISTINCT FROM signatures.signature AS changed
FROM later LEFT JOIN signatures USING (business_id)
WHERE business_id IN (SELECT business_id FROM rating_feed SEMI JOIN visits USING (user_id))"""


def stream_similar_pairs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain similar business pairs, inserting, updating and deleting them as ratings arrive."""

    def set_up(change: Change) -> None:
        store_similar_pairs(change, read_table(spark, data_dir, "train_ratings"))

    store = _open_store(spark, data_dir, output_path, "similar_pairs", set_up)
    _backfill(start_pair_updates, store, data_dir, "rating_feed")
    return store.read("similar_pairs")


STREAM_SIMILAR_PAIRS_SQL = f"""WITH {sql.ALL_VISITS}, {sql.set_pairs("pairs", "all_visits")}
SELECT business_id_1, business_id_2, similarity FROM pairs WHERE similarity >= 0.5"""


def stream_item_predictions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Score the test rows as a request stream using the stored item model."""

    def set_up(change: Change) -> None:
        ItemModel.fit(inputs.ratings(spark, data_dir)).save(change)

    store = _open_store(spark, data_dir, output_path, "item_predictions", set_up)
    start = partial(start_predictions, model=ItemModel.load(store))
    _backfill(start, store, data_dir, "test_ratings")
    return store.read("predictions")


STREAM_ITEM_PREDICTIONS_SQL = f"""WITH {sql.RATINGS},
held_out AS (FROM test_ratings WHERE {sql.HAS_IDS}), {sql.ITEM_CF}
SELECT line_no, user_id, business_id, prediction FROM item_cf"""


def stream_daily_error(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Track the trained user model's daily RMSE on incoming ratings."""

    def set_up(change: Change) -> None:
        UserModel.fit(inputs.ratings(spark, data_dir)).save(change)

    store = _open_store(spark, data_dir, output_path, "daily_error", set_up)
    start = partial(start_error_monitor, model=UserModel.load(store))
    _backfill(start, store, data_dir, "rating_feed")
    return store.read("daily_error").drop("error_sum")


STREAM_DAILY_ERROR_SQL = f"""WITH {sql.RATINGS}, {sql.EVENTS}, held_out AS (FROM events_once),
{sql.USER_CF}
SELECT rated_at::DATE AS rated_on, count(*) AS events,
    count(*) FILTER (NOT known_user) AS new_user_events,
    count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS late_events, {sql.RMSE} AS rmse
FROM user_cf GROUP BY rated_on"""


def _open_store(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None,
    label: str,
    set_up: Callable[[Change], None] = lambda change: None,
) -> Store:
    """Initialize a new store, or reopen the store from a previous run of the same backfill."""
    store = inputs.open_output_store(spark, output_path, label)
    backfill_id = [label, data_dir.rstrip("/")]
    if not store.version:
        with store.change() as change:
            change.note("backfill", backfill_id)
            set_up(change)
    elif store.note("backfill") != backfill_id:
        raise FileExistsError(f"{store.path} already holds another store")
    return store


def _backfill(
    start: Callable[..., StreamingQuery], store: Store, data_dir: str, table: str
) -> None:
    source_df = read_table(store.spark, data_dir, table)
    order_col = "event_id" if table == "rating_feed" else "line_no"
    replay(source_df, order_col, f"{store.path}/inbox", partial(start, store=store))

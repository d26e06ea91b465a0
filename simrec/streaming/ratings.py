"""Streaming queries that maintain ratings and their aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from simrec.jobs.refresh import merge_feed, unseen_events
from simrec.operators.feed import winning_events
from simrec.operators.parsing import parse_lines, rejected_rows, typed_rows
from simrec.operators.ratings import RATING_KEY, mean_stars
from simrec.sources.store import Change, Store
from simrec.streaming.runner import start_updates
from simrec.workspace import materialize


def start_line_ingest(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to "rows" and malformed lines to "rejected". Headers are dropped."""

    def append_batch(change: Change, parsed: DataFrame) -> None:
        change.append("rows", typed_rows(parsed))
        change.append("rejected", rejected_rows(parsed))

    return start_updates(parse_lines(lines), store, append_batch, every)


def start_latest_ratings(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest event per user and business in "current_ratings".

    Late events are always counted, and replace the stored rating if they are newer. The query
    itself is stateless: each micro-batch is merged with the stored table.
    """

    def upsert_batch(change: Change, batch: DataFrame) -> None:
        existing = (
            change.read("current_ratings") if change.has("current_ratings") else None
        )
        latest_events = winning_events(unseen_events(change, batch), existing)
        change.upsert("current_ratings", latest_events, RATING_KEY)

    return start_updates(feed, store, upsert_batch, every)


def start_user_means(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge the feed into the stored "ratings" and maintain "user_means" for users in the feed.

    The full ratings table is aggregated once. After that, each micro-batch only applies its deltas.
    """

    def update_means(change: Change, events: DataFrame) -> None:
        if not change.has("all_user_means"):
            change.replace(
                "all_user_means", mean_stars(change.read("ratings"), "user_id")
            )
        deltas = merge_feed(change, events).selectExpr(
            "user_id",
            "bigint(replaced_stars IS NULL) AS ratings",
            "stars - coalesce(replaced_stars, 0) AS stars",
        )
        old_means = change.read("all_user_means").join(deltas, "user_id", "left_semi")
        partial_sums = deltas.union(
            old_means.selectExpr("user_id", "ratings", "ratings * mean_stars")
        )
        new_means = materialize(
            partial_sums.groupBy("user_id").agg(
                F.sum("ratings").alias("ratings"),
                (F.sum("stars") / F.sum("ratings")).alias("mean_stars"),
            )
        )
        for table in ("all_user_means", "user_means"):
            change.upsert(table, new_means, ["user_id"])

    return start_updates(feed, store, update_means, every)

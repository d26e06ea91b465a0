"""Streaming queries that score with a stored model without modifying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from simrec.functions.measures import squared_error
from simrec.functions.validity import has_ids
from simrec.jobs.refresh import unseen_events
from simrec.operators.item_cf import ItemModel
from simrec.operators.ratings import RATING_KEY
from simrec.operators.user_cf import UserModel
from simrec.sources.store import Change, Store
from simrec.streaming.runner import start_updates
from simrec.workspace import materialize

# An event is late if it is received more than this interval after its event time (`rated_at`).
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def start_predictions(
    requests: DataFrame,
    model: ItemModel | UserModel,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append an answer to "predictions" for every request (line_no, user_id, business_id)."""

    def score_batch(change: Change, batch: DataFrame) -> None:
        change.append(
            "predictions", model.predict(batch).select(*batch.columns, "prediction")
        )

    valid_requests = requests.where(has_ids()).select("line_no", *RATING_KEY)
    return start_updates(valid_requests, store, score_batch, every)


def start_error_monitor(
    feed: DataFrame,
    model: ItemModel | UserModel,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain prediction error metrics by event date in "daily_error".

    The table stores running sums, so an event updates its own date however late it arrives.
    """

    def update_daily_error(change: Change, batch: DataFrame) -> None:
        daily_errors = _aggregate_daily_errors(model, unseen_events(change, batch))
        if change.has("daily_error"):
            daily_errors = daily_errors.union(
                change.read("daily_error").select(daily_errors.columns)
            )
        totals = daily_errors.groupBy("rated_on").agg(
            *[F.sum(c).alias(c) for c in daily_errors.columns[1:]]
        )
        change.replace(
            "daily_error", totals.withColumn("rmse", expr("sqrt(error_sum / events)"))
        )

    return start_updates(feed, store, update_daily_error, every)


def _aggregate_daily_errors(
    model: ItemModel | UserModel, events: DataFrame
) -> DataFrame:
    known_users = model.means.selectExpr("user_id", "true AS known")
    return (
        model.predict(materialize(events.join(known_users, "user_id", "left")))
        .groupBy(to_date("rated_at").alias("rated_on"))
        .agg(
            count("*").alias("events"),
            count_if(col("known").isNull()).alias("new_user_events"),
            count_if(expr(f"received_at > rated_at + {LATENESS_THRESHOLD}")).alias(
                "late_events"
            ),
            F.sum(squared_error()).alias("error_sum"),
        )
    )

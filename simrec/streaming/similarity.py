"""Streaming jobs that incrementally update MinHash signatures and similar pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from simrec.functions.hashing import LinearFamily, union_signature
from simrec.functions.validity import has_ids
from simrec.jobs.refresh import append_missing, update_similar_pairs
from simrec.operators.minhash import Numbering, signatures
from simrec.operators.ratings import RATING_KEY, distinct_visits
from simrec.sources.store import Change, Store
from simrec.streaming.runner import start_updates
from simrec.workspace import materialize


def start_signature_updates(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge the feed's visits into the "signatures" table created by `store_signatures`.

    The signature of a union is the element-wise minimum of the signatures, so the original sets
    are not needed. The user index is fixed; rows of unknown users go to "unnumbered_rows".
    """
    user_index = Numbering(store.read("user_numbers"), store.note("universe"))
    hash_family = LinearFamily(tuple(map(tuple, store.note("hashes"))))

    def upsert_signatures(change: Change, df: DataFrame) -> None:
        unmatched_df = df.join(user_index.table, "user_id", "left_anti").distinct()
        append_missing(change, "unnumbered_rows", unmatched_df, ["event_id"])
        new_df = signatures(
            distinct_visits(df), "business_id", "user_id", hash_family, user_index
        )
        merged = union_signature("added", "signature")
        is_changed = col("changed") | ~merged.eqNullSafe(col("signature"))
        updated_df = (
            new_df.selectExpr("business_id", "signature AS added")
            .join(change.read("signatures"), "business_id", "left")
            .withColumns(
                {"signature": merged, "in_feed": lit(True), "changed": is_changed}
            )
        )
        change.upsert(
            "signatures", materialize(updated_df.drop("added")), ["business_id"]
        )

    return start_updates(feed, store, upsert_signatures, every)


def start_pair_updates(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert, update and delete rows of "similar_pairs", created by `store_similar_pairs`."""
    visits_df = feed.where(has_ids()).select(RATING_KEY)
    return start_updates(visits_df, store, update_similar_pairs, every)

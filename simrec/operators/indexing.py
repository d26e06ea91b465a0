"""Contiguous integer indices for string ids, assigned in bytewise id order."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from simrec.operators.ranking import add_row_numbers
from simrec.operators.skew import join_totals
from simrec.workspace import materialize

ID_KINDS = ("user", "business")


def unpivot_ids(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot user_id and business_id into (kind, id, *extra_cols) rows, dropping null ids."""
    stacked = expr("stack(2, 'user', user_id, 'business', business_id) AS (kind, id)")
    return df.select(stacked, *extra_cols).where(col("id").isNotNull())


def index_distinct_values(
    df: DataFrame, value_col: str, index_col: str, count_col: str
) -> DataFrame:
    """Return each distinct value of `value_col` with its zero-based index and row count."""
    return add_row_numbers(
        df.groupBy(value_col).agg(count("*").alias(count_col)), [value_col], index_col
    )


def index_ids(df: DataFrame, existing_index: DataFrame | None = None) -> DataFrame:
    """Return (kind, id, idx) for the ids in `df`, indexed from 0 within each kind.

    If `existing_index` is given, return only new ids, with indices continuing from it.
    """
    ids = unpivot_ids(df).distinct()
    offsets = {}
    if existing_index is not None:
        ids = ids.join(existing_index, ["kind", "id"], "left_anti")
        offsets = dict(existing_index.groupBy("kind").count().collect())
    ids = materialize(ids)
    indexed_dfs = (
        add_row_numbers(
            ids.where(col("kind") == kind), ["id"], "idx", offsets.get(kind, 0)
        )
        for kind in ID_KINDS
    )
    return reduce(DataFrame.unionByName, indexed_dfs)


@dataclass(frozen=True)
class EncodedRatings:
    """Integer-encoded ratings, with lookup tables that map the indices back to string ids."""

    ratings: DataFrame  # user_idx, business_idx, stars
    users: DataFrame  # user_id, user_ratings, user_idx
    businesses: DataFrame  # business_id, business_ratings, business_idx

    @classmethod
    def of(cls, ratings: DataFrame) -> "EncodedRatings":
        users = index_distinct_values(ratings, "user_id", "user_idx", "user_ratings")
        businesses = index_distinct_values(
            ratings, "business_id", "business_idx", "business_ratings"
        )
        encoded = join_totals(ratings, users, ["user_id"], "user_ratings")
        encoded = join_totals(encoded, businesses, ["business_id"], "business_ratings")
        return cls(
            encoded.select("user_idx", "business_idx", "stars"), users, businesses
        )

    def decoded(self) -> DataFrame:
        """Return the ratings with both their string ids and their integer indices."""
        joined = join_totals(self.ratings, self.users, ["user_idx"], "user_ratings")
        joined = join_totals(
            joined, self.businesses, ["business_idx"], "business_ratings"
        )
        return joined.select(
            "user_id", "business_id", "stars", "user_idx", "business_idx"
        )

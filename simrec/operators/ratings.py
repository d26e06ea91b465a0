"""Cleaning, summarising, weighting and splitting ratings.

Throughout the library, *rows* are raw export records: (line_no, user_id, business_id, stars) with
nulls, invalid stars and duplicates. *Ratings* are valid and have one row per user and business.
*Visits* are the distinct pairs of user and business, regardless of stars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, max_by, when, xxhash64

from simrec.functions.validity import has_ids, is_valid_rating
from simrec.operators.key_filter import resolve_duplicates
from simrec.operators.ranking import with_group_rank
from simrec.operators.skew import range_partition_if_large, join_totals
from simrec.workspace import materialize

RATING_KEY = ["user_id", "business_id"]

_POLICY_COLUMNS = {"latest": "stars", "mean": "mean_stars", "max": "max_stars"}


def other_id_column(id_col: str) -> str:
    return {"user_id": "business_id", "business_id": "user_id"}[id_col]


def aggregate_rating_versions(rows: DataFrame) -> DataFrame:
    """Aggregate valid rows per user and business: latest row, row count, and mean and max stars."""
    return (
        rows.where(is_valid_rating())
        .groupBy(RATING_KEY)
        .agg(
            F.max("line_no").alias("line_no"),
            max_by("stars", "line_no").alias("stars"),
            count("*").alias("versions"),
            avg("stars").alias("mean_stars"),
            F.max("stars").alias("max_stars"),
        )
    )


def clean_ratings(rows: DataFrame, policy: str = "latest") -> DataFrame:
    """Drop invalid rows and deduplicate the rest using `policy`: "latest", "mean" or "max"."""
    if policy not in _POLICY_COLUMNS:
        raise ValueError(
            f"policy must be one of {sorted(_POLICY_COLUMNS)}, not {policy!r}"
        )

    def deduplicate(duplicates: DataFrame) -> DataFrame:
        versions = aggregate_rating_versions(
            range_partition_if_large(duplicates, RATING_KEY)
        )
        return versions.select(*RATING_KEY, col(_POLICY_COLUMNS[policy]).alias("stars"))

    return resolve_duplicates(rows.where(is_valid_rating()), RATING_KEY, deduplicate)


def distinct_visits(rows: DataFrame) -> DataFrame:
    visits = rows.where(has_ids()).select(RATING_KEY)
    return resolve_duplicates(
        visits, RATING_KEY, lambda duplicates: duplicates.distinct()
    )


def mean_stars(ratings: DataFrame, group_col: str) -> DataFrame:
    """Return the rating count and mean stars, grouped by `group_col`."""
    return ratings.groupBy(group_col).agg(
        count("*").alias("ratings"), avg("stars").alias("mean_stars")
    )


def rater_counts(rows: DataFrame) -> DataFrame:
    """Count distinct raters per business, with the count and mean of their latest valid ratings."""
    latest_valid_stars = max_by("stars", when(is_valid_rating(), col("line_no")))
    return (
        rows.where(has_ids())
        .groupBy(RATING_KEY)
        .agg(latest_valid_stars.alias("stars"))
        .groupBy("business_id")
        .agg(
            count("*").alias("raters"),
            count("stars").alias("ratings"),
            avg("stars").alias("mean_stars"),
        )
    )


def apply_iuf_weights(ratings: DataFrame, subset: DataFrame | None = None) -> DataFrame:
    """Add `raters`, and `weighted_stars`: stars times the inverse user frequency ln(m / raters).

    If `subset` is given, only its rows are returned. Counts still come from all `ratings`.
    """
    user_count = ratings.select("user_id").distinct().count()
    raters_per_business = materialize(
        ratings.groupBy("business_id").agg(count("*").alias("raters"))
    )
    return join_totals(
        ratings if subset is None else subset,
        raters_per_business,
        ["business_id"],
        "raters",
    ).select(
        *ratings.columns,
        "raters",
        (col("stars") * log(lit(user_count) / col("raters"))).alias("weighted_stars"),
    )


def split_holdout(ratings: DataFrame, one_in: int = 5, seed: int = 1) -> DataFrame:
    """Add `side`: "validation" for exactly n // one_in of a user's n ratings, else "train".

    Each user's ratings are ordered by a hash of both ids, so sampling is uniform and deterministic.
    """
    sample_hash = xxhash64(lit(seed), *RATING_KEY)
    ranked = with_group_rank(ratings, ["user_id"], [sample_hash, "business_id"])
    is_holdout = col("place") * one_in <= col("group_size")
    return ranked.select(
        *ratings.columns,
        when(is_holdout, "validation").otherwise("train").alias("side"),
    )

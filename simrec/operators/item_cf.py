"""Item-based collaborative filtering: predict from a user's ratings of similar businesses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from simrec.functions.hashing import Banding
from simrec.functions.measures import weighted_mean
from simrec.operators.listings import rank_top_businesses
from simrec.operators.lsh import find_similar_id_pairs
from simrec.operators.matrix import SparseMatrix
from simrec.operators.neighbourhood import (
    LOWEST_ELEVEN,
    NeighbourhoodModel,
    NeighbourSelection,
)
from simrec.operators.overlap import OverlapThreshold, measure_listed_pairs
from simrec.operators.ratings import RATING_KEY
from simrec.operators.skew import split_join
from simrec.workspace import materialize

LINK_RULE = OverlapThreshold(min_common=500, min_jaccard=0.5)


class ItemModel(NeighbourhoodModel):
    """Links businesses as neighbours if they have enough co-raters and a positive correlation."""

    id = "business_id"

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        threshold: OverlapThreshold = LINK_RULE,
        banding: Banding | None = None,
    ) -> "ItemModel":
        """Fit on materialized ratings. With `banding`, only LSH candidate pairs can be linked."""
        return cls.link(ratings, threshold, banding=banding)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add `prediction`, a weighted mean of all n of the user's ratings, and the neighbour count.

        Neighbours are weighted by their correlation and other businesses by 1/n. The latter term is
        derived from the user's rating count and mean, so a request never scans the user's ratings.
        """
        vote_totals = self.votes(requests).groupBy(RATING_KEY).agg(*vote_aggregates())
        return self.answer(requests, vote_totals, predict_from_vote_aggregates())

    def predict_from_links(
        self, requests: DataFrame, selection: NeighbourSelection = LOWEST_ELEVEN
    ) -> DataFrame:
        """Add `prediction` using only the selected neighbours, falling back to the user's mean."""
        selected_votes = self.choose(self.votes(requests), selection)
        scores = selected_votes.groupBy(RATING_KEY).agg(
            weighted_mean(col("neighbour_stars"), col("similarity")).alias("score"),
            count("*").alias("neighbours"),
        )
        return self.answer(requests, scores, col("score"))

    def recommend(self, top_n: int = 10) -> DataFrame:
        """Return each user's top unrated businesses, scored by the user's ratings of neighbours."""
        neighbour_ratings = materialize(self.opinions)
        already_rated = neighbour_ratings.selectExpr("user_id", "neighbour_row AS row")
        scores = (
            split_join(
                self.links, neighbour_ratings, ["neighbour_row"], "neighbour_size"
            )
            .groupBy(already_rated.columns)
            .agg(*vote_aggregates())
            .join(already_rated, already_rated.columns, "left_anti")
            .withColumn("score", col("weighted_stars") / col("link_weight"))
            .selectExpr(*already_rated.columns, "score", "neighbours AS links")
        )
        return rank_top_businesses(scores, self.members, top_n)


def correlate_lsh_pairs(
    visits: DataFrame,
    ratings: DataFrame,
    banding: Banding,
    threshold: OverlapThreshold = LINK_RULE,
) -> DataFrame:
    """Compute rating correlations only for business pairs found by MinHash LSH on `visits`."""
    matrix = SparseMatrix(
        visits, "business_id", "user_id", min_size=threshold.min_common
    )
    pair_cols = ["business_id_1", "business_id_2"]
    similar_pairs = materialize(
        find_similar_id_pairs(matrix, banding, threshold).select(*pair_cols, "jaccard")
    )
    pair_stats = measure_listed_pairs(
        similar_pairs, ratings, "business_id", "user_id", "stars"
    )
    return pair_stats.where(col("common") >= threshold.min_common).join(
        similar_pairs, pair_cols
    )


def vote_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum a request's neighbour votes."""
    return [
        expr("sum(voices) AS neighbours"),
        expr("sum(voices * neighbour_stars) AS linked_stars"),
        expr("sum(voices * similarity) AS link_weight"),
        expr("sum(voices * similarity * neighbour_stars) AS weighted_stars"),
    ]


def predict_from_vote_aggregates() -> Column:
    """Predict from `vote_aggregates` and the user's rating count and mean; null without votes."""
    unlinked_stars = "mean_stars - linked_stars / ratings"
    unlinked_weight = "1 - neighbours / ratings"
    return expr(
        f"(weighted_stars + ({unlinked_stars})) / (link_weight + ({unlinked_weight}))"
    )

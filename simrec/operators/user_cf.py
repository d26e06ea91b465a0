"""User-based collaborative filtering: predict ratings from users with similar rating histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from simrec.functions.hashing import content_digests
from simrec.functions.measures import to_ticks, weighted_mean
from simrec.operators.key_filter import bloom_filter_rows, prune_rare_keys
from simrec.operators.neighbourhood import (
    LOWEST_ELEVEN,
    NEAREST_TEN,
    NeighbourhoodModel,
    NeighbourSelection,
)
from simrec.operators.overlap import OverlapThreshold
from simrec.operators.ranking import top_n_per_group, with_group_rank
from simrec.operators.ratings import RATING_KEY, mean_stars, apply_iuf_weights
from simrec.operators.skew import explode_range, split_join, with_group_size
from simrec.settings import get_tile_size
from simrec.workspace import materialize

NEIGHBOUR_THRESHOLD = OverlapThreshold(min_common=150)

_DIGEST = "struct(digest_a, digest_b)"


class UserModel(NeighbourhoodModel):
    """Neighbourhood model linking positively correlated users with enough co-rated businesses."""

    id = "user_id"

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        threshold: OverlapThreshold = NEIGHBOUR_THRESHOLD,
        by_rarity: bool = False,
    ) -> "UserModel":
        """Fit the model on materialized ratings.

        If `by_rarity` is set, correlations are computed on ratings weighted by inverse user
        frequency (IUF). Predictions always use unweighted ratings.
        """
        if by_rarity:
            active_ratings = prune_rare_keys(ratings, ["user_id"], threshold.min_common)
            weighted_ratings = materialize(apply_iuf_weights(ratings, active_ratings))
            user_means = materialize(mean_stars(ratings, "user_id"))
            return cls.link(
                weighted_ratings, threshold, "weighted_stars", means=user_means
            )
        return cls.link(ratings, threshold)

    def neighbour_table(self) -> DataFrame:
        """Return each user's neighbours ranked by descending similarity, with both mean ratings."""
        pairs = self.links.select("row", "neighbour_row", "similarity")
        for row_col, prefix in (("row", "user"), ("neighbour_row", "neighbour")):
            ids = self.members.selectExpr(
                f"row AS {row_col}",
                f"id AS {prefix}_id",
                f"mean AS {prefix}_mean",
                "copies",
                "seat",
            )
            with_counts = pairs.join(
                ids.where("seat = 1").select(row_col, "copies"), row_col
            )
            pairs = split_join(with_counts, ids, [row_col], "copies").drop(
                row_col, "copies", "seat"
            )
        pairs = materialize(pairs.where("user_id != neighbour_id"))
        return with_group_rank(pairs, ["user_id"], NEAREST_TEN.order()).selectExpr(
            "user_id",
            "neighbour_id",
            "CAST(place AS INT) AS place",
            "similarity",
            "user_mean",
            "neighbour_mean",
        )

    def predict(
        self, requests: DataFrame, selection: NeighbourSelection = LOWEST_ELEVEN
    ) -> DataFrame:
        """Add `prediction` and the number of `neighbours` used to each request.

        The prediction is the user's mean plus the similarity-weighted average of the selected
        neighbours' mean-centred ratings of the business. It is not clipped to the rating scale.
        """
        selected = self.choose(self.votes(requests, selection), selection)
        offsets = selected.groupBy(RATING_KEY).agg(
            mean_offset(), count("*").alias("neighbours")
        )
        return self.answer(requests, offsets, mean_plus_offset())

    def explain(
        self, requests: DataFrame, selection: NeighbourSelection = LOWEST_ELEVEN
    ) -> DataFrame:
        """Return one row per request and selected neighbour, with its normalized `weight`."""
        weight = col("similarity") / F.sum("similarity").over(
            Window.partitionBy(RATING_KEY)
        )
        selected = self.choose(self.votes(requests, selection), selection).select(
            *RATING_KEY,
            "place",
            "neighbour_id",
            "similarity",
            "neighbour_stars",
            "neighbour_mean",
            weight.alias("weight"),
        )
        selected = materialize(selected)
        return bloom_filter_rows(requests, selected, RATING_KEY).join(
            selected, RATING_KEY
        )

    def recommend(
        self, length: int = 10, selection: NeighbourSelection = NEAREST_TEN
    ) -> DataFrame:
        """Return each user's top `length` unrated businesses among those their neighbours rated."""
        candidate_key = ["row", "business_id"]
        ratings = materialize(self.opinions)
        already_rated = ratings.selectExpr("neighbour_row AS row", "business_id")
        votes = self._votes_on_candidates(ratings, length, selection.limit)
        votes = votes.join(already_rated, candidate_key, "left_anti")
        scores = (
            top_n_per_group(votes, candidate_key, selection.order(), selection.limit)
            .groupBy(candidate_key)
            .agg(mean_offset())
            .join(self.members.where("seat = 1"), "row")
            .selectExpr(*candidate_key, "mean + shift AS score")
        )
        top_n = top_n_per_group(
            scores, ["row"], [to_ticks("score").desc(), "business_id"], length
        )
        return self.members.join(materialize(top_n), "row").selectExpr(
            "id AS user_id", "place", "business_id", "score"
        )

    def _votes_on_candidates(
        self, ratings: DataFrame, length: int, limit: int
    ) -> DataFrame:
        """Return all neighbour ratings of the businesses that could rank in a row's top `length`.

        High-degree (heavy) neighbours, such as accounts that rate everything, are not fully
        expanded for each user. Their ratings are looked up only for businesses rated by the other
        neighbours or returned by `_top_panel_candidates`. Links are joined to `neighbours` before
        they fan out into votes, which saves two shuffles.
        """

        def join_neighbours(links: DataFrame) -> DataFrame:
            return links.join(self.neighbours(limit), "neighbour_row")

        def join_ratings(links: DataFrame) -> DataFrame:
            return split_join(links, ratings, ["neighbour_row"], "neighbour_size")

        links = self.links.select(
            "row", "neighbour_row", "neighbour_size", "similarity"
        )
        is_heavy = col("neighbour_size") > get_tile_size(ratings.sparkSession)
        heavy_links = links.where(is_heavy)
        light_links = links.where(~is_heavy)
        if heavy_links.isEmpty():
            return join_ratings(join_neighbours(links))
        light_counts = light_links.groupBy("row").agg(
            F.sum("neighbour_size").alias("walked")
        )
        panels = materialize(
            heavy_links.groupBy("row")
            .agg(*content_digests("neighbour_row"))
            .join(self.members.where("seat = 1"), "row")
            .join(light_counts, "row", "left")
            .selectExpr(
                "row",
                f"{_DIGEST} panel",
                f"size + coalesce(walked, 0) + {length} depth",
            )
        )
        panel_members = heavy_links.join(panels, "row").select(
            "panel", "neighbour_row", "neighbour_size"
        )
        light_candidates = join_ratings(
            light_links.join(panels, "row", "left_semi")
        ).select("row", "business_id")
        heavy_votes = (
            _top_panel_candidates(panels, join_ratings(panel_members.distinct()))
            .union(light_candidates)
            .distinct()
            .join(join_neighbours(heavy_links).drop("neighbour_size"), "row")
            .join(ratings, ["neighbour_row", "business_id"])
        )
        return join_ratings(join_neighbours(light_links)).unionByName(heavy_votes)


def _top_panel_candidates(panels: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return (row, business_id) top-N candidates, covering businesses rated only by a row's panel.

    A *panel* is a row's set of high-degree neighbours, and `ratings` holds all their ratings once
    per distinct panel. Businesses with the same rating pattern within a panel have equal scores,
    and ties are broken by ascending id, so only the first `depth` per pattern are needed. `depth`
    is the recommendation list length plus the rating counts of the user and the other neighbours.
    """
    group_key = ["panel", "pattern"]
    patterns = ratings.groupBy("panel", "business_id").agg(
        *content_digests("neighbour_row", "neighbour_stars")
    )
    patterns = materialize(
        patterns.selectExpr("panel", "business_id", f"{_DIGEST} AS pattern")
    )
    ranked = materialize(with_group_rank(patterns, group_key, ["business_id"]))
    group_sizes = ranked.where("place = 1").select(*group_key, "group_size")
    panel_users = materialize(with_group_size(panels, ["panel"], "users"))
    group_sizes = group_sizes.join(
        panel_users.select("panel", "users").distinct(), "panel"
    )
    candidate_ranks = split_join(group_sizes, panel_users, ["panel"], "users")
    candidate_ranks = explode_range(
        candidate_ranks, "least(depth, group_size)", "place"
    )
    return candidate_ranks.join(ranked, [*group_key, "place"]).select(
        "row", "business_id"
    )


def mean_offset() -> Column:
    """Aggregate the selected votes into a similarity-weighted average of mean-centred ratings."""
    deviation = expr("neighbour_stars - neighbour_mean")
    return weighted_mean(deviation, col("similarity")).alias("shift")


def mean_plus_offset() -> Column:
    return expr("mean_stars + shift")

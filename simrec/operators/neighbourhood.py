"""Shared logic for user-based and item-based collaborative filtering."""

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from simrec.concurrency import run_concurrently
from simrec.functions.hashing import Banding
from simrec.functions.measures import jaccard, to_ticks
from simrec.operators.key_filter import sparse_left_join, bloom_filter_rows
from simrec.operators.lsh import find_similar_row_pairs
from simrec.operators.matrix import SparseMatrix
from simrec.operators.overlap import (
    OverlapThreshold,
    find_overlapping_ids,
    find_overlapping_rows,
)
from simrec.operators.pairs import symmetrize_pairs
from simrec.operators.ranking import top_n_per_group
from simrec.operators.ratings import RATING_KEY, mean_stars, other_id_column
from simrec.operators.skew import find_hot_keys, fits_in_one_task, salted_join
from simrec.operators.vote_batches import join_votes_in_batches
from simrec.settings import get_tile_size
from simrec.sources.store import Change, Store
from simrec.workspace import materialize

# Cold-start prediction for users without ratings.
DEFAULT_STARS = 3.5


@dataclass(frozen=True)
class NeighbourSelection:
    """The policy for selecting the neighbours used in a prediction. Ties go to the smaller id."""

    limit: int = 11
    direction: str = "lowest"

    def __post_init__(self):
        if self.limit < 1 or self.direction not in ("lowest", "highest"):
            raise ValueError(
                f"need limit >= 1 and direction 'lowest' or 'highest', not {self}"
            )

    def order(self) -> list[Column]:
        similarity = to_ticks("similarity")
        return [
            similarity if self.direction == "lowest" else -similarity,
            col("neighbour_id"),
        ]


# The prediction jobs default to LOWEST_ELEVEN, but NEAREST_TEN is usually more accurate.
LOWEST_ELEVEN = NeighbourSelection(11, "lowest")
NEAREST_TEN = NeighbourSelection(10, "highest")


@dataclass(frozen=True)
class NeighbourhoodModel:
    """A graph of users or businesses, linked when their ratings are positively correlated.

    Links connect `SparseMatrix` rows, so a large group of duplicates adds one row rather than all
    of its pairs. `voices` is the number of neighbours that a link represents for each source id.
    """

    id: ClassVar[str]

    members: (
        DataFrame  # id, row, size, copies, seat, mean; for the ids with enough ratings
    )
    links: DataFrame  # row, neighbour_row, neighbour_size, voices, similarity, common, jaccard
    opinions: DataFrame  # neighbour_row, neighbour_size, the other id, neighbour_stars
    means: DataFrame  # user_id, ratings, mean_stars; for all users

    @classmethod
    def link(
        cls,
        ratings: DataFrame,
        threshold: OverlapThreshold,
        value_col: str = "stars",
        banding: Banding | None = None,
        means: DataFrame | None = None,
    ) -> Self:
        """Build the model by correlating, on `value_col`, the ids that meet `threshold`.

        If `banding` is given, linked ids must also match on a band. If materialized `means` are
        given for all users, `ratings` may omit ids with too few ratings to be linked.
        """
        matrix = rating_vectors(ratings, cls.id, threshold, value_col)
        links, user_means = run_concurrently(
            ratings.sparkSession,
            lambda: _build_neighbour_links(matrix, threshold, banding),
            lambda: (
                materialize(mean_stars(ratings, "user_id")) if means is None else means
            ),
        )
        neighbour_ratings = matrix.entries_of(
            matrix.rows.join(links, "row", "left_semi")
        ).selectExpr(
            "row AS neighbour_row",
            "size AS neighbour_size",
            f"key AS {other_id_column(cls.id)}",
            "stars AS neighbour_stars",
        )
        return cls(matrix.members.drop("varies"), links, neighbour_ratings, user_means)

    @classmethod
    def load(cls, store: Store) -> Self:
        return cls(
            *(
                store.read(name)
                for name in ("members", "links", "opinions", "user_means")
            )
        )

    def save(self, change: Change) -> None:
        change.replace_all(
            members=self.members,
            links=self.links,
            opinions=self.opinions,
            user_means=self.means,
        )

    def votes(
        self, requests: DataFrame, selection: NeighbourSelection | None = None
    ) -> DataFrame:
        """Return, for each distinct request, the links to neighbours that have a matching rating.

        Most requests join their few links first, then look up the rating. High-degree rows (hubs)
        reverse the join order: matching ratings first, then the link. This avoids joining every
        request for a popular business with all of its raters.

        If the `selection` later passed to `choose` is given, neighbour ids are joined onto the
        links here, which avoids shuffling the much larger votes table in `choose`.
        """
        other_col = other_id_column(self.id)
        is_small = fits_in_one_task(requests)
        sized_links = (
            self.links if selection is None else self._named(self.links, selection)
        )
        links = sized_links.drop("neighbour_size")
        rows = self.members.selectExpr(f"id AS {self.id}", "row")
        requests = bloom_filter_rows(requests, rows, [self.id])
        hot_keys = find_hot_keys(requests, self.id)
        row_requests = salted_join(
            requests.select(RATING_KEY).distinct(), rows, self.id, hot_keys
        )
        hot_rows = hot_keys and materialize(
            hot_keys.join(rows, self.id).groupBy("row").sum("uses")
        )

        def join_via_links(row_requests: DataFrame, links: DataFrame) -> DataFrame:
            linked = salted_join(row_requests, links, "row", hot_rows)
            return linked.join(self.opinions, ["neighbour_row", other_col])

        def get_non_hub_votes(row_requests: DataFrame) -> DataFrame:
            if is_small:
                return join_via_links(row_requests, links)
            row_requests = materialize(row_requests)
            votes, unbatched = join_votes_in_batches(
                row_requests, sized_links, self.opinions, other_col
            )
            if unbatched.isEmpty():
                return votes
            return votes.unionByName(
                join_via_links(row_requests, unbatched.drop("neighbour_size"))
            )

        hubs = (
            self.links.groupBy("row")
            .count()
            .where(f"count > {get_tile_size(links.sparkSession)}")
        )
        if hubs.isEmpty():
            return get_non_hub_votes(row_requests)
        hubs = materialize(hubs)
        hub_requests, non_hub_requests = (
            materialize(row_requests.join(hubs, "row", how)) for how in ("semi", "anti")
        )
        ratings = materialize(self.opinions)
        matching = salted_join(
            ratings, hub_requests, other_col, find_hot_keys(ratings, other_col)
        )
        return get_non_hub_votes(non_hub_requests).unionByName(
            matching.join(links, ["row", "neighbour_row"])
        )

    def choose(
        self, votes: DataFrame, selection: NeighbourSelection, *group_cols: str
    ) -> DataFrame:
        """Select the top votes per request and `group_cols`, with `neighbour_id` and `place`."""
        with_ids = (
            votes if "neighbour_id" in votes.columns else self._named(votes, selection)
        )
        candidates = with_ids.where(f"neighbour_id != {self.id}")
        return top_n_per_group(
            candidates, [*RATING_KEY, *group_cols], selection.order(), selection.limit
        )

    def neighbours(self, max_per_row: int) -> DataFrame:
        """Return (neighbour_row, neighbour_id, neighbour_mean) for the first ids of each row."""
        return self.members.where(f"seat <= {max_per_row}").selectExpr(
            "row AS neighbour_row", "id AS neighbour_id", "mean AS neighbour_mean"
        )

    def answer(
        self, requests: DataFrame, vote_stats: DataFrame, prediction: Column
    ) -> DataFrame:
        """Add `prediction` and `neighbours`. Requests without `vote_stats` get the user's mean."""
        enriched = sparse_left_join(requests, materialize(vote_stats), RATING_KEY)
        hot_keys = find_hot_keys(requests, "user_id")
        means = bloom_filter_rows(self.means, requests, ["user_id"])
        return salted_join(enriched, means, "user_id", hot_keys, "left").select(
            *requests.columns,
            coalesce(prediction, mean_stars_or_default()).alias("prediction"),
            expr("CAST(coalesce(neighbours, 0) AS INT)").alias("neighbours"),
        )

    def _named(self, df: DataFrame, selection: NeighbourSelection) -> DataFrame:
        return df.join(self.neighbours(selection.limit + 1), "neighbour_row")


def correlated_pairs(
    ratings: DataFrame,
    id_col: str,
    threshold: OverlapThreshold,
    target_ids: DataFrame | None = None,
) -> DataFrame:
    """Compute the Pearson `correlation` of user or business pairs that meet `threshold`."""
    return find_overlapping_ids(
        rating_vectors(ratings, id_col, threshold), threshold, target_ids
    )


def rating_vectors(
    ratings: DataFrame,
    id_col: str,
    threshold: OverlapThreshold,
    value_col: str = "stars",
) -> SparseMatrix:
    """Build the rating matrix of users or businesses with enough ratings to meet `threshold`."""
    return SparseMatrix(
        ratings,
        id_col,
        other_id_column(id_col),
        value_col,
        min_size=threshold.min_common,
    )


def mean_stars_or_default() -> Column:
    return coalesce("mean_stars", lit(DEFAULT_STARS))


def _build_neighbour_links(
    matrix: SparseMatrix, threshold: OverlapThreshold, banding: Banding | None
) -> DataFrame:
    pairs = (
        find_similar_row_pairs(matrix, banding, threshold)
        if banding
        else find_overlapping_rows(matrix, threshold)
    )
    directed = symmetrize_pairs(
        matrix.with_copies(pairs.where("correlation > 0")), "row"
    )
    return materialize(
        directed.withColumn("jaccard", jaccard()).selectExpr(
            "row_1 AS row",
            "row_2 AS neighbour_row",
            "size_2 AS neighbour_size",
            "copies_2 - if(row_1 = row_2, 1, 0) AS voices",
            "correlation AS similarity",
            "common",
            "jaccard",
        )
    )

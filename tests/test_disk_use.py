"""Test the shuffle volume and disk usage of large jobs. All ratings are synthetic."""

import uuid
from pathlib import Path

import numpy as np
import pytest
from simrec.operators import key_filter
from simrec.operators.evaluation import errors_by_cold_start
from simrec.operators.listings import merge_listings
from simrec.operators.neighbourhood import NeighbourSelection
from simrec.operators.overlap import OverlapThreshold, measure_in_batches
from simrec.operators.ratings import clean_ratings
from simrec.operators.user_cf import UserModel
from simrec.settings import HOT_ROWS, TILE_ROWS
from simrec.sources.store import Store
from simrec.streaming.prediction import _aggregate_daily_errors
from simrec.workspace import materialize, new_scratch_path, short_lived_tables
from tests.support import assert_tables_equal, configured

USERS, REGULARS, SHOPS = 1_000, 12, 20
NUM_RATINGS = REGULARS * SHOPS + (USERS - REGULARS) * 2
OVERLAP_THRESHOLD = OverlapThreshold(min_common=10)


@pytest.fixture(scope="module")
def session(spark):
    """Create a session that treats small tables as large and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS, "15")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def ratings(session):
    """Build ratings where a few active users rate the same shops and the rest rate two others each."""
    count_expr = f"if(id < {REGULARS}, {SHOPS}, 2)"
    visits_df = session.range(USERS).selectExpr(
        "id", f"explode(sequence(1, {count_expr})) AS n"
    )
    return materialize(
        visits_df.selectExpr(
            "string(id) AS user_id",
            f"string(if(id < {REGULARS}, -n, 2 * (id DIV 4) + n)) AS business_id",
            "double(1 + n % 3 + pmod(hash(id, n), 3)) AS stars",
        )
    )


def count_scratch_tables(spark) -> int:
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    return len(list(scratch_dir.rglob("_SUCCESS")))


def shuffle_records_per_stage(spark, action) -> list[int]:
    """Run `action` and return the number of shuffle records written by each of its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    ]


@pytest.mark.parametrize("words", [1, 20, key_filter.MAX_WORDS])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    ratings, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    input_df = ratings.selectExpr("nullif(user_id, '1') AS user_id")
    keys_df = input_df.where("user_id IS NULL OR user_id % 5 = 0")
    matched_df, unmatched_df = key_filter.KeyFilter.of(keys_df, ["user_id"]).split(
        input_df
    )
    assert keys_df.exceptAll(matched_df).isEmpty()
    assert matched_df.count() + unmatched_df.count() == NUM_RATINGS


@pytest.fixture(scope="module")
def export(ratings):
    """Return the ratings plus superseded versions of a few of them, with lower line numbers."""
    superseded_df = ratings.where("user_id = '3'").selectExpr(
        "user_id", "business_id", "1D", "0L"
    )
    return materialize(ratings.selectExpr("*", "1L AS line_no").union(superseded_df))


def test_cleaning_shuffles_only_duplicate_rows(session, ratings, export):
    cleaned_df = clean_ratings(export)
    assert (
        max(shuffle_records_per_stage(session, cleaned_df.collect)) < NUM_RATINGS / 10
    )
    assert_tables_equal(cleaned_df, ratings)


@pytest.fixture(scope="module")
def neighbours(ratings):
    return UserModel.fit(ratings, OVERLAP_THRESHOLD)


def test_fit_does_not_shuffle_ratings_of_low_activity_users(session, ratings):
    assert (
        max(
            shuffle_records_per_stage(
                session, lambda: UserModel.fit(ratings, OVERLAP_THRESHOLD)
            )
        )
        <= USERS
    )


@pytest.mark.parametrize("limit", [SHOPS - 1, SHOPS])
def test_batched_votes_match_unbatched_joins(session, ratings, neighbours, limit):
    with configured(session, {HOT_ROWS: 10**6}):
        expected_df = neighbours.votes(ratings)
    with configured(session, {TILE_ROWS: limit}):
        votes_df = neighbours.votes(ratings).select(expected_df.columns)
    assert expected_df.count() > REGULARS * SHOPS
    assert_tables_equal(votes_df, expected_df)


def test_votes_do_not_shuffle_every_request_neighbour_pair(
    session, ratings, neighbours
):
    votes_df = neighbours.votes(ratings)
    assert (
        max(shuffle_records_per_stage(session, votes_df.collect))
        <= 2 * REGULARS * SHOPS
    )


def test_rarity_weighting_does_not_shuffle_ratings_of_low_activity_users(
    session, ratings
):
    assert (
        max(
            shuffle_records_per_stage(
                session,
                lambda: UserModel.fit(ratings, OVERLAP_THRESHOLD, by_rarity=True),
            )
        )
        <= USERS
    )


def test_predictions_for_known_ids_are_segmented_without_a_shuffle(session, ratings):
    predictions = {"exact": ratings.selectExpr("*", "stars AS prediction")}

    def check_segment_counts():
        report_df = errors_by_cold_start(predictions, ratings.where("user_id != '50'"))
        counts = dict(report_df.select("segment", "test_rows").collect())
        assert counts == {"known": NUM_RATINGS - 2, "new_user": 2}

    assert max(shuffle_records_per_stage(session, check_segment_counts)) <= USERS


def test_candidate_votes_include_neighbour_ids(neighbours):
    votes_df = neighbours._votes_on_candidates(neighbours.opinions, length=1, limit=1)
    assert (
        votes_df.where("neighbour_id IS NOT NULL").count()
        == neighbours.links.count() * SHOPS
    )


def test_error_monitor_looks_up_known_users_once(
    session, ratings, neighbours, monkeypatch
):
    events_df = ratings.selectExpr(
        "*", "localtimestamp() rated_at", "localtimestamp() received_at"
    )

    def fake_predict(_, requests):
        assert not any(shuffle_records_per_stage(session, requests.collect))
        return requests.selectExpr("*", "stars AS prediction")

    monkeypatch.setattr(UserModel, "predict", fake_predict)
    assert _aggregate_daily_errors(neighbours, events_df).first().events == NUM_RATINGS


def test_votes_do_not_shuffle_requests_of_low_activity_users(
    session, ratings, neighbours
):
    assert (
        max(
            shuffle_records_per_stage(
                session, lambda: neighbours.votes(ratings).collect()
            )
        )
        < NUM_RATINGS / 2
    )


def test_requests_without_votes_are_shuffled_only_for_mean_lookup(
    session, ratings, neighbours
):
    shuffle_counts = shuffle_records_per_stage(
        session, neighbours.predict(ratings).collect
    )
    assert sum(count >= NUM_RATINGS for count in shuffle_counts) == 1


def test_predict_shuffles_means_only_for_requested_users(session, ratings, neighbours):
    predictions_df = neighbours.predict(ratings.where("user_id IN ('3', '50')"))
    assert max(shuffle_records_per_stage(session, predictions_df.collect)) < USERS / 5


def test_requests_without_explanations_are_not_shuffled(session, ratings, neighbours):
    explanations_df = neighbours.explain(ratings, NeighbourSelection(limit=1))
    assert (
        max(shuffle_records_per_stage(session, explanations_df.collect))
        < NUM_RATINGS / 2
    )


def test_save_does_not_shuffle_ratings_of_low_activity_users(
    session, neighbours, tmp_path
):
    with Store(session, str(tmp_path)).change() as transaction:
        assert (
            max(
                shuffle_records_per_stage(session, lambda: neighbours.save(transaction))
            )
            < NUM_RATINGS / 2
        )
        assert transaction.read("opinions").count() == REGULARS * SHOPS


def test_batched_overlap_packs_only_rows_of_candidate_pairs(session, ratings):
    cells_df = ratings.selectExpr(
        "bigint(user_id) row", "2L AS size", "bigint(business_id) col"
    )
    pairs_df = session.range(1).selectExpr(
        "50L row_1", "51L row_2", "2L size_1", "2L size_2"
    )
    overlaps_df = measure_in_batches(pairs_df, cells_df)
    assert max(shuffle_records_per_stage(session, overlaps_df.collect)) < USERS / 10
    assert overlaps_df.first().common == 2


def test_merge_shuffles_only_ratings_with_duplicate_keys(session, ratings, export):
    rater_counts_df = ratings.groupBy("business_id").count()
    group_id_expr = "if(business_id = '102', '101', business_id) AS group_id"
    groups_df = materialize(
        rater_counts_df.selectExpr("business_id", group_id_expr, "count AS raters")
    )

    def check_merge():
        listing_counts = sorted(
            row.listings for row in merge_listings(export, groups_df).collect()
        )
        assert listing_counts == [1] * (NUM_RATINGS - 8) + [2] * 4

    # The only large shuffle contains the hashes used to detect duplicates.
    assert (
        sum(
            count > NUM_RATINGS / 2
            for count in shuffle_records_per_stage(session, check_merge)
        )
        == 1
    )

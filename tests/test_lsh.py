"""Tests comparing approximate MinHash LSH search with exact all-pairs similarity."""

import pytest

from simrec.functions.hashing import (
    HASHES_12,
    HASHES_20,
    HASHES_28,
    SEEDED_108,
    Banding,
)
from simrec.operators.lsh import (
    choose_banding,
    find_candidate_id_pairs,
    find_similar_id_pairs,
)
from simrec.operators.minhash import Numbering, signatures
from simrec.operators.overlap import OverlapThreshold
from simrec.plans import inputs, sql
from simrec.plans.catalog import QUERIES
from simrec.plans.similarity import EXACT_SIMILAR_PAIRS_SQL
from tests.support import make_df, collect_sorted, parametrize_runs, sql_rows

DATASETS = ["small", "medium", "odd"]
PAIR_METRICS_SQL = (
    "SELECT business_id_1, business_id_2, similarity, common, size_1, size_2 FROM pairs"
)


def load_ground_truth(
    data_dir: str, query: str = f"WITH {sql.SET_PAIRS} {PAIR_METRICS_SQL}"
) -> dict:
    return {row[:2]: row[2:] for row in sql_rows(data_dir, query)}


def assert_verified_subset(actual: list[tuple], true_pairs: list[tuple]) -> None:
    """Assert no duplicates, no false positives, recall >= 90%, and no missed identical sets.

    The last field of each row must be its similarity.
    """
    assert len(set(actual)) == len(actual) >= 0.9 * len(true_pairs) > 0
    assert {row for row in true_pairs if row[-1] == 1} <= set(actual) <= set(true_pairs)


@pytest.mark.parametrize("threshold", [0.2, 0.3])
def test_banding_has_high_recall_at_low_thresholds(spark, small_data, threshold):
    sets = inputs.read_business_sets(spark, small_data)
    rule = OverlapThreshold(min_jaccard=threshold)
    pairs_df = find_similar_id_pairs(sets, choose_banding(threshold), rule)
    true_pairs = [
        (*pair, jaccard)
        for pair, (jaccard, *_) in load_ground_truth(small_data).items()
    ]
    assert_verified_subset(
        collect_sorted(pairs_df.select("business_id_1", "business_id_2", "jaccard")),
        [row for row in true_pairs if row[-1] >= threshold],
    )


def test_signatures_match_hand_computed_values(spark):
    """User 0 hashes to b mod p, user 1 to (a + b) mod p, and a large index exercises each modulus."""
    user_indices = [("zero", 0, 1), ("one", 1, 1), ("large", 1_000_000, 1)]
    index_df = make_df(spark, user_indices, "user STRING, number BIGINT, sets INT")
    visits_df = index_df.selectExpr("user AS business", "user")
    signatures_df = signatures(
        visits_df, "business", "user", HASHES_20, Numbering(index_df, 10**9)
    )
    actual = {
        row.business: " ".join(map(str, row.signature))
        for row in signatures_df.collect()
    }
    assert actual == {
        "zero": "51 23 321 101 91 345 552 37 63 67 342 29 26 83 119 445 340 300 21 21",
        "one": "964 77 943 102 108 1110 939 48 65 108 885 320 29 556 127 766 1291 831 245 1008",
        "large": "9519 74 5436359 168 860 585768 24840 1849 20 3652 360537 8798 "
        "14 11429 334 128029 143602 158025 22673277 5532495",
    }


@pytest.mark.parametrize("banding", [Banding(HASHES_12), Banding(SEEDED_108, 3)])
def test_candidates_equal_bucket_collisions_passing_size_filter(
    cramped_spark, odd_data, banding
):
    visits_df = inputs.read_visits(cramped_spark, odd_data).repartition(7)
    signature_rows = signatures(
        visits_df, "business_id", "user_id", banding.family
    ).collect()
    offsets = range(0, len(banding.family), banding.width)
    bands = {
        row[0]: {(i, *row.signature[i : i + banding.width]) for i in offsets}
        for row in signature_rows
    }
    expected = {
        (a, b)
        for a, size_a, _ in signature_rows
        for b, size_b, _ in signature_rows
        if a < b
        and 2 * min(size_a, size_b) >= max(size_a, size_b)
        and bands[a] & bands[b]
    }
    candidates_df = find_candidate_id_pairs(
        inputs.read_business_sets(cramped_spark, odd_data), banding
    )
    assert (
        set(collect_sorted(candidates_df.select("business_id_1", "business_id_2")))
        == expected
    )


def test_hashes_do_not_overflow_on_large_user_indices(spark):
    user_indices = [1_011_533, 5_000_000_000]
    universe_size = 6_000_000_000
    index_df = make_df(
        spark,
        [(str(n), n, 1) for n in user_indices],
        "user STRING, number BIGINT, sets INT",
    )
    visits_df = index_df.selectExpr("'b' AS business", "user")
    signatures_df = signatures(
        visits_df, "business", "user", HASHES_28, Numbering(index_df, universe_size)
    )
    assert signatures_df.first().signature == [
        min((a * u + b) % p % universe_size for u in user_indices)
        for a, b, p in HASHES_28.coefficients
    ]


def test_collision_probability_matches_banding_formula():
    assert Banding(HASHES_20).catch_chance(0.5) == pytest.approx(0.944, abs=1e-3)
    assert Banding(SEEDED_108, 3).catch_chance(0.5) == pytest.approx(0.992, abs=1e-3)
    assert [choose_banding(threshold).width for threshold in (0.2, 0.3, 0.5)] == [
        1,
        2,
        3,
    ]
    assert choose_banding(0.01) is None
    with pytest.raises(ValueError):
        Banding(HASHES_12, 13)


def test_small_set_path_gives_same_signatures_without_extra_shuffle(spark, capsys):
    entries_df = spark.range(60).selectExpr(
        "if(id < 30, 0, id % 7 + 1) AS set", "id AS key"
    )
    is_small = entries_df["set"] > 0
    signatures_df = signatures(entries_df, "set", "key", SEEDED_108, is_small=is_small)
    signatures_df.explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
    assert collect_sorted(signatures_df) == collect_sorted(
        signatures(entries_df, "set", "key", SEEDED_108)
    )

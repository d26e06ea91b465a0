"""Tests for collaborative filtering: a hand-computed four-user example and hot-key optimizations."""

import random

import pytest

from simrec.operators.item_cf import ItemModel
from simrec.operators.neighbourhood import NeighbourSelection, correlated_pairs
from simrec.operators.on_demand import predict_on_demand
from simrec.operators.overlap import OverlapThreshold
from simrec.operators.user_cf import UserModel
from simrec.plans import neighbourhood
from simrec.settings import HOT_ROWS, TILE_ROWS
from simrec.workspace import materialize
from tests.support import (
    assert_tables_equal,
    configured,
    make_df,
    run_sql,
    write_data_dir,
)

RATINGS_SCHEMA = "user_id STRING, business_id STRING, stars DOUBLE"
STARS = {
    "u1": {"i1": 5, "i2": 3, "i3": 4},
    "u2": {"i1": 4, "i2": 2, "i3": 5, "i4": 4},
    "u3": {"i1": 1, "i2": 5, "i4": 2},
    "u4": {"i1": 5, "i2": 1, "i4": 5},
}


def make_ratings_df(spark, ratings_by_user):
    rows = [
        (user, *rating)
        for user, ratings in ratings_by_user.items()
        for rating in ratings.items()
    ]
    return materialize(make_df(spark, rows, RATINGS_SCHEMA))


def add_line_numbers(rows) -> list[tuple]:
    return [(n, *row) for n, row in enumerate(rows)]


def collect_predictions(spark, predict_fn, *pairs, **options) -> list[float]:
    requests_df = make_df(
        spark, add_line_numbers(pairs), "n INT, user_id STRING, business_id STRING"
    )
    predictions_df = predict_fn(requests_df, **options)
    return [row.prediction for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def ratings(spark):
    return make_ratings_df(spark, STARS)


@pytest.fixture(scope="module")
def users(ratings):
    return UserModel.fit(ratings, OverlapThreshold(min_common=2))


@pytest.fixture(scope="module")
def items(ratings):
    return ItemModel.fit(ratings, OverlapThreshold(min_common=2, min_jaccard=0.5))


def test_min_support_is_inclusive_and_negative_correlations_are_retained(ratings):
    pairs = correlated_pairs(
        ratings, "user_id", OverlapThreshold(min_common=3)
    ).collect()
    assert {
        (row.user_id_1, row.user_id_2): row.correlation for row in pairs
    } == pytest.approx(
        {
            ("u1", "u2"): 0.654654,
            ("u2", "u3"): -0.970725,
            ("u2", "u4"): 1,
            ("u3", "u4"): -0.970725,
        },
        abs=1e-6,
    )


def test_user_based_prediction_and_fallbacks(spark, users):
    predictions = collect_predictions(
        spark, users.predict, ("u1", "i4"), ("u1", "i4"), ("u1", "new"), ("new", "i1")
    )
    assert predictions == pytest.approx([4.904719, 4.904719, 4, 3.5])


@pytest.mark.parametrize("direction, expected", [("lowest", 4.25), ("highest", 16 / 3)])
def test_prediction_uses_selected_neighbour_without_clipping(
    spark, users, direction, expected
):
    predictions = collect_predictions(
        spark, users.predict, ("u1", "i4"), selection=NeighbourSelection(1, direction)
    )
    assert predictions == pytest.approx([expected])


def test_selection_skips_neighbours_who_did_not_rate_the_business(spark, users):
    predictions = collect_predictions(
        spark, users.predict, ("u2", "i3"), selection=NeighbourSelection(1, "highest")
    )
    explanation_df = users.explain(
        make_df(spark, [("u2", "i3", 5)], RATINGS_SCHEMA),
        NeighbourSelection(1, "highest"),
    )
    assert predictions == pytest.approx([3.75])
    assert [(row.neighbour_id, row.weight) for row in explanation_df.collect()] == [
        ("u1", 1)
    ]


def test_item_based_prediction_and_fallbacks(spark, items):
    predictions = collect_predictions(
        spark, items.predict, ("u1", "i4"), ("u2", "i2"), ("u1", "new"), ("new", "i4")
    )
    assert predictions == pytest.approx([4.398510, 3.75, 4, 3.5])


def test_prediction_from_links_only(spark, items):
    predictions = collect_predictions(
        spark, items.predict_from_links, ("u1", "i4"), ("u1", "i1"), ("new", "i4")
    )
    assert predictions == pytest.approx([5, 4, 3.5])


@pytest.mark.parametrize("name", ["users", "items"])
def test_save_and_load_preserves_recommendations(request, store, name):
    model = request.getfixturevalue(name)
    with store.change() as change:
        model.save(change)
    assert_tables_equal(type(model).load(store).recommend(), model.recommend())


@pytest.mark.parametrize("strangers, expected", [(9, 3 + 2 / 3), (10, 3)])
def test_uncorrelated_hot_key_raters_displace_negatively_correlated_neighbour(
    cramped_spark, strangers, expected
):
    ratings_by_user = {
        "asker": {"chain": 5, "cafe": 1},
        "opposite": {"chain": 1, "cafe": 5, "mall": 2},
    }
    ratings_by_user |= {
        f"stranger{n}": {"chain": 3, "mall": 5} for n in range(strangers)
    }
    requests_df = make_df(cramped_spark, [("asker", "mall", 4)], RATINGS_SCHEMA)
    result = predict_on_demand(
        make_ratings_df(cramped_spark, ratings_by_user), requests_df
    ).first()
    assert result.prediction == pytest.approx(expected)


@pytest.mark.parametrize("chain_count, users", [(3, 900), (50, 3_000)])
def test_pruning_raters_of_hot_businesses_preserves_predictions(
    cramped_spark, tmp_path, chain_count, users
):
    rng = random.Random(11)
    chains = [f"chain{n}" for n in range(chain_count)]
    train = [
        (
            f"user{n}",
            business,
            rng.choice([1, 5, 5] if business in chains else [1, 3, 4]),
        )
        for n in range(users)
        for business in [*rng.sample(chains, rng.randint(1, 3)), f"cafe{n // 35}"]
    ]
    test = [(f"user{n}", rng.choice([*chains, "cafe3"]), 3) for n in range(70, 140)]
    tables = {"train_ratings": train, "test_ratings": test}
    data_dir = write_data_dir(
        tmp_path, {name: add_line_numbers(rows) for name, rows in tables.items()}
    )
    with configured(cramped_spark, {TILE_ROWS: 40, HOT_ROWS: 50 * chain_count}):
        predictions_df = neighbourhood.user_cf_on_demand(cramped_spark, data_dir)
    assert_tables_equal(
        predictions_df, run_sql(data_dir, neighbourhood.USER_CF_ON_DEMAND_SQL)
    )


def test_recommendations_fully_account_for_high_degree_neighbours(
    cramped_spark, tmp_path
):
    rng = random.Random(12)
    base_ratings = {f"shop{n}": rng.randint(1, 5) for n in range(6_000)}
    train = [("bot", business, stars) for business, stars in base_ratings.items()]
    for business in rng.sample(sorted(base_ratings), 5_900):
        train.append(
            ("other bot", business, min(base_ratings[business], rng.randint(3, 5)))
        )
    for n in range(3):
        businesses = [
            f"shop{index}" for index in [*range(160), *rng.sample(range(160, 200), 12)]
        ]
        train += [
            (f"user{n}", business, max(base_ratings[business], rng.randint(1, 3)))
            for business in businesses
        ]
    data_dir = write_data_dir(tmp_path, {"train_ratings": add_line_numbers(train)})
    with configured(cramped_spark, {TILE_ROWS: 1_000}):
        recommendations_df = neighbourhood.user_cf_recommendations(
            cramped_spark, data_dir
        )
    assert_tables_equal(
        recommendations_df, run_sql(data_dir, neighbourhood.USER_CF_RECOMMENDATIONS_SQL)
    )


@pytest.mark.parametrize("arguments", [(0, "lowest"), (3, "best")])
def test_neighbour_selection_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        NeighbourSelection(*arguments)

"""Tests for on-demand prediction without a fitted model, on synthetic clustered ratings."""

from random import Random

import pytest
from pyspark.sql.functions import explode

from simrec.operators import on_demand
from simrec.plans.neighbourhood import USER_CF_ON_DEMAND_SQL, user_cf_on_demand
from simrec.settings import HOT_ROWS, TILE_ROWS
from simrec.workspace import materialize
from tests.support import assert_tables_equal, configured, run_sql, write_data_dir


def make_clustered_data(num_clusters: int) -> tuple[list[tuple], list[tuple]]:
    """Generate ratings and prediction requests for clusters that share only one popular business."""
    rng, train, test = Random(3), [], []
    for cluster in range(num_clusters):
        businesses = [f"shop{n} of {cluster}" for n in range(20)]
        for n in range(50):
            user = f"user{n} of {cluster}"
            held_out, *rated = rng.sample(businesses, 18 if n < 6 else 4)
            train += [(user, business, float(rng.randint(1, 5))) for business in rated]
            test.append((user, held_out, 3.0))
            (train if n % 3 else test).append((user, "chain", float(rng.randint(1, 5))))
    return train, test


def assert_predictions_match_sql(spark, output_dir, train, test, config) -> None:
    tables = {"train_ratings": train, "test_ratings": test}
    numbered_tables = {
        name: [(n, *row) for n, row in enumerate(rows)] for name, rows in tables.items()
    }
    data_dir = write_data_dir(output_dir, numbered_tables)
    with configured(spark, config):
        predictions_df = user_cf_on_demand(spark, data_dir)
    assert_tables_equal(predictions_df, run_sql(data_dir, USER_CF_ON_DEMAND_SQL))


def test_rating_replication_and_vote_row_count_are_bounded(
    spark, tmp_path, monkeypatch
):
    counts = {}
    original_run_slices = on_demand.run_slices

    def run_slices_spy(target_df, neighbours_df, *args):
        votes_df = materialize(original_run_slices(target_df, neighbours_df, *args))
        counts.update(
            cells=neighbours_df.select(explode("cells")).count(), votes=votes_df.count()
        )
        return votes_df

    monkeypatch.setattr(on_demand, "run_slices", run_slices_spy)
    train, test = make_clustered_data(30)
    assert_predictions_match_sql(
        spark, tmp_path, train, test, {HOT_ROWS: 1_000, TILE_ROWS: 100}
    )
    assert counts["cells"] < 1.5 * len(train)
    assert counts["votes"] <= len(test)


def test_sliced_predictions_for_high_degree_user_match_sql(spark, tmp_path):
    train, test = make_clustered_data(8)
    businesses = sorted({business for _, business, _ in train})
    train += [
        ("bot", business, 1.0 + n % 5) for n, business in enumerate(businesses[:-20])
    ]
    test += [
        ("bot", business, 3.0)
        for business in ["chain", "unknown", *businesses[-30:], businesses[-1]]
    ]
    assert_predictions_match_sql(
        spark, tmp_path, train, test, {HOT_ROWS: 60, TILE_ROWS: 100}
    )

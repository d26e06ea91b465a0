"""Tests for similarity search without a threshold, on synthetic data with 20 very active users."""

from random import Random

import pytest
from simrec.plans.catalog import QUERIES, get_reference_sql
from simrec.settings import TILE_ROWS
from tests.support import assert_tables_equal, configured, run_sql, write_data_dir


def write_hub_data(output_dir, num_businesses: int) -> str:
    rng, ratings = Random(1), []
    for n in range(num_businesses):
        users = [f"hub{hub}" for hub in range(20) if hub % 3 != n % 4]
        users += [f"guest{rng.randrange(num_businesses)}" for _ in range(1 + n % 2)]
        ratings += [(user, f"shop{n}", 3.0) for user in users]
    output_dir.mkdir()
    return write_data_dir(
        output_dir, {"train_ratings": [(n, *row) for n, row in enumerate(ratings)]}
    )


@pytest.mark.parametrize("name", ["top_similar_businesses"])
def test_results_match_all_pairs_reference(spark, tmp_path, name):
    data_dir = write_hub_data(tmp_path / "data", 600)
    with configured(spark, {TILE_ROWS: 50}):
        assert_tables_equal(
            QUERIES[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
        )

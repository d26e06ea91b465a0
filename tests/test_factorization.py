"""Test the matrix factorization model on held-out accuracy and against a NumPy reference."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from simrec.operators.evaluation import recommend_most_popular
from simrec.operators.ratings import mean_stars
from simrec.plans import inputs, sql
from simrec.plans.neighbourhood import ITEM_CF_PREDICTIONS_SQL, USER_CF_PREDICTIONS_SQL
from tests.support import assert_tables_equal, run_sql, parametrize_runs, sql_rows


def training_ratings(data_dir: str) -> list[tuple]:
    return sql_rows(
        data_dir, f"WITH {sql.RATINGS} SELECT user_id, business_id, stars FROM ratings"
    )


def vectors(factors_df) -> dict[str, np.ndarray]:
    return {row[0]: np.array(row.factors) for row in factors_df.collect()}


def solve_ridge(factors, stars, regularization: float = 0.25) -> np.ndarray:
    x = np.array(factors, dtype=float)
    return np.linalg.solve(
        x.T @ x + regularization * len(x) * np.eye(x.shape[1]), x.T @ stars
    )


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_valid_top_k(
    rows, query_vectors: dict, item_vectors: dict, excluded_pairs: set
) -> None:
    """Assert that (query, rank, item, score) rows form full, sorted top-10 lists with recall >= 95%."""
    top_k = defaultdict(list)
    for query, rank, item, score in sorted(rows):
        top_k[query].append((-score, item))
        assert rank == len(top_k[query]) and (query, item) not in excluded_pairs
        assert score == pytest.approx(
            query_vectors[query] @ item_vectors[item], abs=1e-9
        )
    hits = 0
    for query, vector in query_vectors.items():
        exact_scores = sorted(
            vector @ item_vectors[item]
            for item in item_vectors
            if (query, item) not in excluded_pairs
        )[-10:]
        assert top_k[query] == sorted(set(top_k[query])) and len(top_k[query]) == len(
            exact_scores
        )
        hits += sum(-score >= exact_scores[0] - 1e-9 for score, _ in top_k[query])
    assert hits >= 0.95 * len(rows)


def test_most_popular_recommendations_exclude_already_rated_items(
    cramped_spark, odd_data
):
    ratings_df = inputs.ratings(cramped_spark, odd_data)
    reference_sql = f"""WITH {sql.RATINGS}, {sql.means()},
    scores AS (FROM means, (SELECT business_id, count(*) AS score FROM ratings GROUP BY 1))
    {sql.select_top_ten("scores ANTI JOIN ratings USING (user_id, business_id)")}"""
    recommendations_df = recommend_most_popular(
        ratings_df, mean_stars(ratings_df, "user_id")
    )
    assert_tables_equal(
        recommendations_df,
        run_sql(odd_data, reference_sql).select(recommendations_df.columns),
    )

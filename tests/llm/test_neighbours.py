"""Tests for multi-index nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from simrec.llm import queries
from simrec.llm.multi_index import NUM_SUBSTRINGS, MultiIndex, Quantizer
from simrec.llm.neighbours import VectorIndex, select_valid_vectors
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def table(spark, matrix: np.ndarray):
    return make_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def brute_force(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows, matrix = [], matrix.astype("f4").astype("f8")
    for query in query_ids:
        ranked = sorted(
            (-score, n) for n, score in enumerate(matrix @ matrix[query]) if n != query
        )
        rows += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return rows


def assert_high_recall(actual: list, expected: list[tuple]) -> None:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )


def test_probe_finds_all_codes_within_radius_and_prunes_most_others():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.4, (2_000, 32)
    )
    index = MultiIndex(Quantizer.fit(vectors), np.arange(2_000), vectors)
    distances = np.bitwise_count(index.codes[::100, None] ^ index.codes).sum(axis=2)
    hit_mask = np.zeros(distances.shape, bool)
    for radius in range(3):
        hit_mask |= index.probe(index.codes[::100], radius)
        assert (
            hit_mask[distances < NUM_SUBSTRINGS * (radius + 1)].all()
            and hit_mask.mean() < 0.3
        )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(8, 200)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (400, 200)
    )
    quantizer = Quantizer.fit(vectors)
    baseline = np.linalg.qr(rng.normal(size=quantizer.rotation.shape))[0]
    centred = vectors - quantizer.centre
    assert np.allclose(
        quantizer.rotation.T @ quantizer.rotation, np.eye(baseline.shape[1])
    )
    assert (
        np.abs(centred @ quantizer.rotation).sum()
        > 1.1 * np.abs(centred @ baseline).sum()
    )


@pytest.mark.parametrize("width", [3, 48])
def test_recall_is_high_with_varying_norms_and_nonzero_mean(spark, width):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1_500, width)) * rng.lognormal(0, 0.5, (1_500, 1)) + 0.5
    df = table(spark, matrix)
    result_df = VectorIndex.build(df, shard_rows=600).nearest(
        df.where("vec_id % 10 = 0"), k=10
    )
    assert_high_recall(
        result_df.collect(), brute_force(matrix, range(0, 1_500, 10), 10)
    )


def test_unbounded_radius_is_exact_and_breaks_ties_by_smaller_id(cramped_spark):
    matrix = np.random.default_rng(4).choice([-1.0, 1.0, 2.0], (300, 3))
    df = table(cramped_spark, matrix)
    result_df = VectorIndex.build(df, shard_rows=120).search(
        select_valid_vectors(df), 20, math.inf
    )
    assert sorted(result_df.collect()) == brute_force(matrix, range(300), 20)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    valid_rows = [(10, [1, 2]), (10, [1, 2]), (10, [5, 5]), (11, [-3]), (12, [0, 1, 7])]
    df = make_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1])], VECTORS_SCHEMA
    )
    df = with_conflicting_columns(df, "shard", "score")
    result_df = VectorIndex.build(df).nearest(df.where("vec_id <= 10"))
    assert sorted(result_df.collect()) == [(10, 1, 12, 2), (10, 2, 11, -3)]


@pytest.mark.parametrize("count", [0, 1])
def test_returns_no_rows_without_candidates(spark, count):
    df = table(spark, np.ones((count, 4)))
    assert VectorIndex.build(df).nearest(table(spark, np.ones((1, 4)))).isEmpty()


def test_query_has_high_recall(spark, small_data):
    rows = sorted(queries.read(spark, small_data, "embeddings").collect())
    expected = brute_force(
        np.array([row.embedding for row in rows]), range(0, len(rows), 20), 20
    )
    assert_high_recall(
        queries.nearest_embeddings(spark, small_data).collect(), expected
    )

"""Tests comparing exact overlap search with a brute-force pairwise implementation in Python."""

import random
from fractions import Fraction
from itertools import combinations
from statistics import correlation

import pytest

from simrec.operators import overlap
from simrec.operators.components import component_roots
from simrec.operators.listings import cluster_listings
from simrec.operators.matrix import SparseMatrix
from simrec.operators.overlap import (
    HALF_SHARED,
    OverlapThreshold,
    find_overlapping_ids,
    prefix_filter_candidates,
)
from simrec.settings import HOT_ROWS
from simrec.workspace import materialize
from tests.support import configured, make_df, collect_sorted

ENTRIES_SCHEMA = "name STRING, key INT, stars DOUBLE"


def random_vectors() -> dict[str, dict[int, float]]:
    """Generate sparse vectors with varying overlap by mutating templates, plus exact duplicates."""
    rng = random.Random(3)
    vectors = {}
    for size in (1, 2, 3, 5, 9, 17, 40, 170):
        template = rng.sample(range(2 * size + 8), size)
        for n in range(9):
            keys = [key for key in template if rng.random() > n / 14] + [n] * (n % 2)
            vectors[f"{size}-{n}"] = {
                key: rng.choice([1.1, 3.3, 3.3, 5.0]) for key in keys
            }
        vectors |= {f"{size}-copy{n}": vectors[f"{size}-0"] for n in range(3)}
    return {name: vector for name, vector in vectors.items() if vector}


VECTORS = random_vectors()


@pytest.fixture(scope="module", params=["spark", "cramped_spark"])
def matrix(request):
    rows = [
        (name, *entry) for name, vector in VECTORS.items() for entry in vector.items()
    ]
    entries_df = materialize(
        make_df(request.getfixturevalue(request.param), rows, ENTRIES_SCHEMA)
    )
    return SparseMatrix(entries_df, "name", "key", "stars")


def brute_force(rule: OverlapThreshold) -> dict[tuple, float]:
    correlations = {}
    for a, b in combinations(sorted(VECTORS), 2):
        common_keys = VECTORS[a].keys() & VECTORS[b].keys()
        jaccard = Fraction(len(common_keys), len(VECTORS[a] | VECTORS[b]))
        if len(common_keys) >= rule.min_common and jaccard >= Fraction(
            str(rule.min_jaccard)
        ):
            x, y = ([VECTORS[name][key] for key in common_keys] for name in (a, b))
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            correlations[a, b, len(VECTORS[a]), len(common_keys)] = (
                correlation(x, y) if has_variance else 0
            )
    return correlations


@pytest.mark.parametrize(
    "rule",
    [
        OverlapThreshold(),
        HALF_SHARED,
        OverlapThreshold(1, 1.0),
        OverlapThreshold(8),
        OverlapThreshold(3, 0.3),
    ],
    ids=str,
)
def test_overlap_search_matches_brute_force(matrix, rule):
    actual = {
        (row.name_1, row.name_2, row.size_1, row.common): row.correlation
        for row in find_overlapping_ids(matrix, rule).collect()
    }
    assert actual == pytest.approx(brute_force(rule), abs=1e-9)


def test_prefix_filter_skips_pairs_of_unchanged_rows(matrix, monkeypatch):
    cells_df = matrix.marking(
        make_df(matrix.spark, [("17-3",), ("40-2",)], "name STRING")
    )
    changed_rows = {row.row for row in cells_df.where("touched").collect()}
    joined_pairs = []
    original_split_join = overlap.split_join

    def split_join_spy(*args):
        joined_df = original_split_join(*args)
        joined_pairs.extend(joined_df.select("row_1", "row_2").collect())
        return joined_df

    monkeypatch.setattr(overlap, "split_join", split_join_spy)
    prefix_filter_candidates(cells_df, HALF_SHARED)
    assert (
        len(changed_rows) == 2
        and joined_pairs
        and all(changed_rows & set(pair) for pair in joined_pairs)
    )


def test_key_shared_by_all_sets_generates_no_candidates(spark):
    entries_df = spark.range(3_000).selectExpr(
        "id", "explode(array(-1, id, id + 10000)) AS key"
    )
    cells_df = SparseMatrix(materialize(entries_df), "id", "key").ranked_cells
    assert cells_df.count() == 3_000
    assert prefix_filter_candidates(cells_df, HALF_SHARED).isEmpty()


def test_large_duplicate_group_is_clustered_without_pairwise_comparison(spark):
    visits_df = spark.range(50_000).selectExpr(
        "concat('b', id) AS business_id", "explode(array('u', 'v')) AS user_id"
    )
    sets = SparseMatrix(materialize(visits_df), "business_id", "user_id")
    assert sets.rows.count() == 1
    assert collect_sorted(
        cluster_listings(sets).groupBy("group_id", "group_size").count()
    ) == [("b0", 50_000, 50_000)]


def test_connected_components_handle_long_paths_and_large_star_graphs(any_spark):
    path_nodes = random.Random(5).sample(range(160), 160)
    star_edges = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    edges = [*zip(path_nodes, path_nodes[1:]), *star_edges, (7_000, 7_000)]
    roots_df = component_roots(
        make_df(any_spark, edges, "node_1 BIGINT, node_2 BIGINT"), "node"
    )
    expected = dict.fromkeys(range(1, 160), 0) | dict.fromkeys(
        [*range(1_001, 1_200), 2_000], 1_000
    )
    assert collect_sorted(roots_df) == sorted(expected.items(), key=repr)


@pytest.mark.parametrize("limits", [(0, 0.5), (1, -0.1), (1, 1.5)])
def test_overlap_threshold_rejects_invalid_limits(limits):
    with pytest.raises(ValueError):
        OverlapThreshold(*limits)


def test_metrics_for_many_pairs_avoid_joining_pairs_to_cells(spark, monkeypatch):
    rows = [
        (name, *entry) for name, vector in VECTORS.items() for entry in vector.items()
    ]
    matrix = SparseMatrix(
        materialize(make_df(spark, rows, ENTRIES_SCHEMA)), "name", "key", "stars"
    )
    monkeypatch.setattr(
        overlap, "measure", lambda *_: pytest.fail("pairs were joined to cells")
    )
    monkeypatch.setattr(overlap, "PAIRS_PER_BATCH", 50)
    with configured(spark, {HOT_ROWS: 200}):
        pairs = find_overlapping_ids(matrix, OverlapThreshold(8)).collect()
    actual = {
        (row.name_1, row.name_2, row.size_1, row.common): row.correlation
        for row in pairs
    }
    assert len(pairs) == len(actual)
    assert actual == pytest.approx(brute_force(OverlapThreshold(8)), abs=1e-9)

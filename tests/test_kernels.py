"""Property-based tests comparing the NumPy kernels with pure Python reference implementations."""

from statistics import correlation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simrec.functions.block_kernels import correlate_by_group
from simrec.functions.kernels import contract_edges

STARS = st.sampled_from([1.0, 2.5, 3.3, 4.0, 5.0])
NODES = st.integers(0, 25)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 4), STARS, STARS), min_size=1))
def test_correlations_by_group(rows):
    group_ids, correlations = correlate_by_group(*map(np.array, zip(*rows)))
    assert list(group_ids) == sorted({group for group, _, _ in rows})
    for group_id, actual in zip(group_ids, correlations):
        x, y = zip(*[(x, y) for group, x, y in rows if group == group_id])
        expected = correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else 0
        assert actual == pytest.approx(expected, abs=1e-9)


@deterministic_settings
@given(st.lists(st.tuples(NODES, NODES), min_size=1))
def test_contract_edges_links_each_node_to_component_minimum(edges):
    components: list[set[int]] = []
    for edge in map(set, edges):
        merged = edge.union(*[nodes for nodes in components if nodes & edge])
        components = [nodes for nodes in components if not nodes & edge] + [merged]
    contracted = contract_edges(
        pa.table(list(map(list, zip(*edges))), names=["high", "low"])
    )
    assert {row["high"]: row["low"] for row in contracted.to_pylist()} == {
        node: min(nodes) for nodes in components for node in nodes if node != min(nodes)
    }

"""Tests for data mixing against per-source targets computed in pure Python."""

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from simrec.llm.mixing import mix, plan_mix
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONFIG,
    prose,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support import configured, make_df, collect_sorted

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
DOCS_PER_SOURCE = {
    "": 3,
    "B": 300,
    "a": 40,
    "c": 9,
    None: 60,
    "\uff21": 100,
    "\U0001f600": 20,
}


def corpus() -> list[tuple]:
    rng = Random(1)
    sources = [name for name, count in DOCS_PER_SOURCE.items() for _ in range(count)]
    docs = [(prose(rng, rng.randint(1, 60)), name) for name in sources]
    docs += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        (" ", "wordless"),
    ]
    return [(doc_id, *doc) for doc_id, doc in enumerate(docs)]


def targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(make_df(spark, corpus(), SOURCE_DOCS_SCHEMA), (5, 2, 1))


def test_each_source_is_within_one_document_of_target(plan):
    rows_by_source = defaultdict(list)
    sizes = Counter()
    for row, (doc_id, text, source) in zip(
        sorted(plan.collect()), corpus(), strict=True
    ):
        assert (row.doc_id, row.source, row.size) == (
            doc_id,
            source,
            len(split_words(text)),
        )
        rows_by_source[source].append(row)
        sizes[source] += row.size
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    expected = targets(sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))))
    assert expected[""] == 3 * sizes[""] and not uses_python_workers(plan)
    for source, rows in rows_by_source.items():
        sampling_rate = expected[source] / max(sizes[source], 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(expected[source]) for row in rows)
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.taken for row in rows) - expected[source]) <= max(
            row.size for row in rows
        )


def test_mix_matches_plan_with_skewed_source_and_conflicting_columns(
    cramped_spark, plan
):
    docs_df = make_df(cramped_spark, corpus()[::-1], SOURCE_DOCS_SCHEMA).repartition(5)
    docs_df = with_conflicting_columns(docs_df, "row", "size", "copies", "key")
    mixed_df = mix(docs_df, (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    expected = Counter({row.doc_id: row.copies for row in plan.collect()})
    assert (
        Counter(row.doc_id for row in mixed_df.where("size = 'mine'").collect())
        == expected
    )


def test_mix_matches_plan_without_broadcast_joins(spark, plan):
    with configured(spark, NO_BROADCAST_CONFIG):
        mixed_rows = mix(
            make_df(spark, corpus(), SOURCE_DOCS_SCHEMA), (5, 2, 1)
        ).collect()
    expected = Counter({row.doc_id: row.copies for row in plan.collect()})
    assert Counter(row.doc_id for row in mixed_rows) == expected


def test_handles_named_weights_duplicate_rows_and_unreachable_target(spark):
    rows = [(None, "a b", None)] * 4 + [(1, LONG_TEXT, "unnamed")]
    plan_df = plan_mix(
        make_df(spark, rows, SOURCE_DOCS_SCHEMA), {None: 1.0}, max_copies=2
    )
    assert (
        collect_sorted(plan_df.select("target", "copies")) == [(0, 0)] + [(16, 2)] * 4
    )


def test_empty_input_returns_empty_plan_and_invalid_weights_raise(spark):
    assert plan_mix(make_df(spark, [], SOURCE_DOCS_SCHEMA), (1,)).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(make_df(spark, [], SOURCE_DOCS_SCHEMA), (1, -1))

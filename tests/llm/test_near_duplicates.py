"""Tests for near-duplicate components against a brute-force pairwise comparison in Python."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from simrec.llm import near_duplicates, queries
from simrec.llm.components import connected_components
from simrec.llm.joins import BROADCAST_ROWS_CONF
from simrec.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from simrec.llm.shingles import MinHash
from simrec.settings import TILE_ROWS
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import configured, make_df, collect_sorted


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def corpus() -> list[str | None]:
    """Generate varied near-duplicates, a long chain, a shared passage and a threshold pair."""
    rng = Random(1)
    originals = [prose(rng, size) for size in (12, 60, 100, 300)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 9))
        for text in originals
        for _ in range(30)
    ]
    chain_words = [f"w{n}" for n in range(200)]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 150, 4)]
    texts += [f"{originals[2]} {prose(rng, 30)}" for _ in range(30)]
    texts += ["p q r s t u v w x", "p q r s t u v w", "p q r s t u", "P Q R S T"]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["an exact copy"] * 160]
    return rng.sample(texts, len(texts))


def brute_force(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (
            100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
            > 0
        ):
            min_root, max_root = sorted([component[a], component[b]])
            component = {
                n: min_root if root == max_root else root
                for n, root in component.items()
            }
    return [
        (n, len(shingles[n]), component[n], n == component[n]) for n in sorted(texts)
    ]


def test_components_match_brute_force(spark):
    result_df = find_near_duplicates(
        make_documents_df(spark, corpus()), MinHash(shingle_words=2)
    )
    assert sorted(result_df.collect()) == brute_force(dict(enumerate(corpus())), 2)


def test_components_match_brute_force_when_groups_are_salted_and_tiled(cramped_spark):
    with configured(cramped_spark, {TILE_ROWS: 20, BROADCAST_ROWS_CONF: 0}):
        result_df = find_near_duplicates(make_documents_df(cramped_spark, corpus()))
    assert sorted(result_df.collect()) == brute_force(dict(enumerate(corpus())), 5)


def test_large_groups_above_and_just_below_threshold_scale_linearly(spark, monkeypatch):
    rng = Random(2)
    original = prose(rng, 200)
    passage = prose(rng, 100)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1_500)]
    texts += [
        f"{passage} {' '.join(f'own{n}x{i}' for i in range(18))}" for n in range(1_500)
    ]
    tiled_row_counts = []
    original_per_tile = near_duplicates._per_tile

    def record_row_count(df, *args):
        tiled_row_counts.append(df.count())
        return original_per_tile(df, *args)

    monkeypatch.setattr(near_duplicates, "_per_tile", record_row_count)
    with configured(spark, {TILE_ROWS: 100}):
        deduped_rows = (
            find_near_duplicates(make_documents_df(spark, texts))
            .where("kept")
            .collect()
        )
    assert sorted(row.doc_id for row in deduped_rows) == [0, *range(1_500, 3_000)]
    assert max(tiled_row_counts) < 5 * len(texts)


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=400)
    texts = [
        " ".join(map(str, range(start, start + 70_000))) for start in (0, 7_778, 70_000)
    ]
    base, similar, disjoint = minhash.minima(minhash.sets(pa.array(texts)))
    assert (
        np.mean(base == similar) == pytest.approx(0.8, abs=0.03)
        and np.mean(base == disjoint) < 0.01
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(Random(3), 100)
    rows = [
        (1, text),
        (1, text),
        (1, "shorter"),
        (2, f"{text} more"),
        (None, "no id"),
        (3, None),
    ]
    rows += [(4, None), (5, LONG_TEXT), (6, f"first {LONG_TEXT}"), (7, "shorter")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "row", "kept", "place", "count"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in sorted(deduped_df.collect())] == [
        rows[n] for n in (0, 5, 6, 7, 9)
    ]


def test_empty_input_has_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_connected_components_handles_chains_hubs_and_degenerate_edges(spark):
    chain = Random(4).sample(range(40), 40)
    hub_edges = [(900, leaf) for leaf in range(100, 400)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (100, 900), (7_000, 7_000), (None, 5)]
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )
    components_df = connected_components(make_df(spark, edges, "a BIGINT, b BIGINT"))
    assert collect_sorted(components_df) == sorted(expected.items(), key=repr)


def test_query_matches_brute_force(spark, small_data):
    texts = dict(
        queries.read(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.near_duplicate_components(spark, small_data)
    assert sorted(result_df.collect()) == brute_force(texts, 2)

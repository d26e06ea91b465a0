"""Test shard assignment against a cumulative sum computed in plain Python."""

from collections import Counter
from random import Random

import pytest

from simrec.llm import queries
from simrec.llm.__main__ import main
from simrec.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def expected_shard_assignments(sizes: list[int], num_shards: int) -> list[tuple]:
    assignments = []
    prefix_sum = 0
    row_counts = Counter()
    byte_counts = Counter()
    for size in sizes:
        shard = (2 * prefix_sum + size) * num_shards // (2 * sum(sizes))
        assignments.append((size, shard, row_counts[shard], byte_counts[shard]))
        prefix_sum, row_counts[shard], byte_counts[shard] = (
            prefix_sum + size,
            row_counts[shard] + 1,
            byte_counts[shard] + size,
        )
    return assignments


def assign_shards_by_size(docs_df, num_shards: int):
    return assign_shards(docs_df.withColumn("size", record_size()), num_shards)


@pytest.mark.parametrize("extra", [[], [LONG_TEXT]], ids=["even", "one giant"])
def test_shard_assignments_match_cumulative_sum_reference(cramped_spark, extra):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *extra,
        *(prose(rng, rng.randint(0, 90)) for _ in range(400)),
    ]
    result_df = assign_shards_by_size(
        make_documents_df(cramped_spark, texts).repartition(5), 7
    )
    sizes = [len((text or "").encode()) + 8 for text in texts]
    rows = (
        result_df.orderBy("doc_id")
        .select("size", "shard", "slot", "byte_offset")
        .collect()
    )
    assert rows == expected_shard_assignments(sizes, 7) and not uses_python_workers(
        result_df
    )
    for shard in range(7):
        assert abs(
            sum(row[0] for row in rows if row.shard == shard) - sum(sizes) / 7
        ) < max(sizes)


def test_sharding_handles_duplicates_null_ids_and_conflicting_columns(spark):
    docs_df = make_df(spark, [(5, "same")] * 10 + [(None, "text")] * 2, DOCS_SCHEMA)
    result_df = assign_shards_by_size(
        with_conflicting_columns(docs_df, "part", "tie", "first", "base", "slot"), 3
    )
    assert collect_sorted(result_df.select("shard", "slot")) == [
        (shard, slot) for shard in range(3) for slot in range(4)
    ]
    assert set(collect_sorted(result_df.select("part", "tie", "first", "base"))) == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards_by_size(make_documents_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards_by_size(make_documents_df(spark, []), 0)


def test_written_shards_contain_every_document(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 3)
    write_shards(docs_df, 3, str(tmp_path / "shards"))
    shards_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    assert [row.text for row in shards_df.collect()] == EDGE_CASE_TEXTS * 3
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_cli_writes_manifest_of_all_documents(spark, small_data, tmp_path):
    main(["balanced_shards", small_data, str(tmp_path / "manifest")])
    rows = sorted(spark.read.parquet(str(tmp_path / "manifest")).collect())
    assignments = [(row.size, row.shard, row.slot, row.byte_offset) for row in rows]
    assert assignments == expected_shard_assignments(
        [row.size for row in rows], queries.NUM_SHARDS
    )
    assert len(rows) == queries.read(spark, small_data, "documents").count()

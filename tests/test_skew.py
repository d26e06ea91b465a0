import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from simrec.operators.ranking import add_row_numbers, top_n_per_group, with_group_rank
from simrec.operators.skew import (
    range_partition_if_large,
    join_totals,
    split_join,
    with_group_size,
)
from simrec.workspace import materialize
from tests.support import assert_tables_equal, configured, make_df, collect_sorted

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def skewed(cramped_spark):
    """Return a skewed DataFrame in which 800 of the 900 rows have key 0."""
    df = cramped_spark.range(900).selectExpr(
        "if(id < 800, 0, id DIV 4) AS key", "id AS value"
    )
    return materialize(df)


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_totals_matches_unsalted_join_and_reduces_skew(cramped_spark, skewed, how):
    totals_df = materialize(skewed.groupBy("key").count().where("key % 5 != 1"))
    with configured(cramped_spark, NO_BROADCAST_CONFIG):
        salted_df = join_totals(skewed, totals_df, ["key"], "count", how)
        unsalted_df = skewed.join(totals_df, "key", how)
        assert_tables_equal(salted_df, unsalted_df)
        assert max_partition_fraction(unsalted_df) > 0.85
        assert max_partition_fraction(salted_df) < 0.55


def test_join_totals_salts_unmatched_hot_key(cramped_spark, skewed):
    totals_df = materialize(skewed.groupBy("key").count())
    with configured(cramped_spark, NO_BROADCAST_CONFIG):
        filtered_totals_df = totals_df.where("key > 0")
        salted_df = join_totals(
            skewed, filtered_totals_df, ["key"], "count", "left", all_totals=totals_df
        )
        assert_tables_equal(salted_df, skewed.join(filtered_totals_df, "key", "left"))
        assert max_partition_fraction(salted_df) < 0.55


def test_split_join_matches_unsalted_join_and_reduces_skew(skewed):
    split_df = materialize(with_group_size(skewed, ["key"], "size"))
    replicated_df = split_df.where("value % 100 < 2").withColumnRenamed(
        "value", "other"
    )
    joined_df = split_join(replicated_df, split_df, ["key"], "size")
    assert_tables_equal(joined_df, replicated_df.join(split_df.drop("size"), "key"))
    assert max_partition_fraction(joined_df) < 0.55


def test_group_rank_is_correct_for_hot_and_regular_keys(skewed):
    ranked_df = with_group_rank(skewed, ["key"], [desc("value")])
    assert {row.value: row.place for row in ranked_df.collect()} == {
        value: 800 - value if value < 800 else 4 - value % 4 for value in range(900)
    }
    with configured(skewed.sparkSession, NO_BROADCAST_CONFIG):
        assert max_partition_fraction(ranked_df) < 0.55


def test_row_numbers_are_consecutive_in_bytewise_order(cramped_spark):
    names = [f"n{n}" for n in range(200)] + ["", " ", "Z", "é", "￮", "\U0001f600"]
    random.Random(1).shuffle(names)
    df = make_df(cramped_spark, [(name,) for name in names], "name STRING").repartition(
        7
    )
    row_numbers = dict(add_row_numbers(df, ["name"], "number", start=10).collect())
    assert row_numbers == {
        name: n for n, name in enumerate(sorted(names, key=str.encode), 10)
    }


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], ["value"], 2)
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert collect_sorted(top_df.where("key = 0")) == [(0, 0, 1), (0, 1, 2)]


def test_range_partitioning_colocates_regular_keys_and_splits_hot_key(
    skewed, monkeypatch
):
    monkeypatch.setattr("simrec.operators.skew.SMALL_INPUT_BYTES", 0)
    partitioned_df = range_partition_if_large(skewed, skewed.columns).distinct()
    assert_tables_equal(partitioned_df, skewed)
    assert max_partition_fraction(partitioned_df) < 0.55
    partition_ids_df = partitioned_df.withColumn("task", spark_partition_id())
    key_partitions = {(row.key, row.task) for row in partition_ids_df.collect()}
    assert len(key_partitions) <= len({key for key, _ in key_partitions}) + 2

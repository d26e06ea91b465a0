"""Test distributed prefix sums against a sequential cumulative sum."""

from itertools import accumulate

from pyspark.sql.functions import col, input_file_name

from simrec.llm.prefix_sums import with_prefix_sums
from tests.support import configured, make_df

NUM_TASKS = 16


def test_sums_are_exact_and_skewed_key_is_balanced_across_partitions(spark):
    rows = sorted((max(n, 2_000), n, n % 7) for n in range(6_000))
    input_df = make_df(spark, rows, "key BIGINT, id BIGINT, size BIGINT").repartition(3)
    with configured(spark, {"spark.sql.shuffle.partitions": NUM_TASKS}):
        result_df = with_prefix_sums(input_df, ["key", "id"], before=col("size"))
    expected = accumulate((size for _, _, size in rows), initial=0)
    assert sorted(result_df.collect()) == [
        (*row, prefix_sum) for row, prefix_sum in zip(rows, expected)
    ]

    stored_df = spark.read.parquet(*result_df.inputFiles())
    rows_per_file = [
        row["count"] for row in stored_df.groupBy(input_file_name()).count().collect()
    ]
    assert (
        len(rows_per_file) == NUM_TASKS
        and max(rows_per_file) < 1.8 * len(rows) / NUM_TASKS
    )

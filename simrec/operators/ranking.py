"""Row numbering and ranking that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from simrec.functions.literals import bigint_array_literal
from simrec.operators.skew import join_totals, get_max_size
from simrec.settings import get_hot_key_threshold, get_task_count
from simrec.workspace import materialize

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
ROW_BITS = 33

Order = Sequence[str | Column]


def add_monotonic_ids(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add unique BIGINT ids that increase with `order_by` but are not consecutive.

    The result is materialized, so the ids are stable across reads.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start`, sorted by `order_by`.

    Rows are numbered within each range partition. Only the per-partition row counts are collected
    to the driver, to compute each partition's offset.
    """
    with_ids = add_monotonic_ids(df, order_by, output_col)
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(index, 0) for index in range(max(counts, default=0)))
    offsets = bigint_array_literal(accumulate(partition_sizes, initial=start))
    return with_ids.withColumn(
        output_col, offsets[partition_id] + col(output_col).bitwiseAND(2**ROW_BITS - 1)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank.

    Spark applies the limit within each task before the shuffle, so a hot group stays small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank).where(col(output_col) <= limit)


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    size_col: str,
    output_col: str,
    max_size: int,
) -> DataFrame:
    """Add each row's 1-based rank within its group. `size_col` holds the group's size.

    Small groups use a window. Hot groups are numbered by one range-partitioned sort, and each
    group's starting offset is subtracted. `max_size` is the size of the largest group.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    task_count = get_task_count(df.sparkSession)
    rank = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    if max_size <= threshold:
        return df.repartition(task_count, *keys).withColumn(output_col, rank)
    df = materialize(df)
    is_hot = col(size_col) > threshold
    numbered = add_row_numbers(df.where(is_hot), [*keys, *order_by], output_col)
    group_offsets = materialize(
        numbered.groupBy(*keys).agg(
            F.min(output_col).alias("_first"), count("*").alias("_rows")
        )
    )
    hot_rows = join_totals(numbered, group_offsets, keys, "_rows")
    hot_rows = hot_rows.withColumn(
        output_col, col(output_col) - col("_first") + 1
    ).drop("_first", "_rows")
    return df.where(~is_hot).withColumn(output_col, rank).unionByName(hot_rows)


def with_group_rank(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's rank within its group as `place`, and `group_size`. `df` is read twice."""
    group_sizes = materialize(df.groupBy(*keys).agg(count("*").alias("group_size")))
    max_size = get_max_size(group_sizes, "group_size")
    with_sizes = join_totals(df, group_sizes, keys, "group_size", max_size=max_size)
    return rank_in_groups(with_sizes, keys, order_by, "group_size", "place", max_size)

"""Global prefix sums that avoid sorting the whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from simrec.llm.columns import unique_column_name
from simrec.llm.scratch import materialize
from simrec.settings import get_task_count


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named value, ordered by `order_by`.

    Each range partition computes its local prefix sums. Only the partition totals, one row each, go
    through a single task, and their prefix sums are broadcast back as offsets. The partitions are
    materialized in between, so recovery from executor loss cannot move rows between partitions.

    `df` is read twice because range partitioning samples it. Values must be non-null and of an
    exact numeric type. Ties in `order_by` are broken arbitrarily.
    """
    partition_col = unique_column_name(df, "part")
    num_tasks = get_task_count(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_tasks, *order_by).withColumn(
        partition_col, spark_partition_id()
    )
    local_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: _sum_over(value, local_window) for name, value in values.items()
    }
    # Repartition by id: the window's default hash partitioning would spread the ranges unevenly.
    local_sums_df = materialize(
        partitioned_df.repartitionById(num_tasks, col(partition_col)).withColumns(
            local_sums
        )
    )
    totals_df = local_sums_df.groupBy(partition_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_col = unique_column_name(local_sums_df, "base")
    offsets = (_sum_over(col(name), offset_window).alias(name) for name in values)
    offsets_df = totals_df.select(partition_col, struct(*offsets).alias(offset_col))
    return (
        local_sums_df.join(broadcast(offsets_df), partition_col)
        .withColumns({name: col(name) + col(offset_col)[name] for name in values})
        .drop(partition_col, offset_col)
    )


def _sum_over(value: Column, window: Window) -> Column:
    return coalesce(F.sum(value).over(window), lit(0))

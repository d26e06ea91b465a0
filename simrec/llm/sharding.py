"""Split documents into contiguous, byte-balanced shards using global prefix sums of their sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from simrec.llm.columns import null_to_empty, unique_column_name
from simrec.llm.prefix_sums import with_prefix_sums
from simrec.llm.scratch import materialize

# Size of the id stored alongside each record's text.
RECORD_OVERHEAD_BYTES = 8


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return octet_length(null_to_empty("text")).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's `shard`, and its zero-based `slot` and `byte_offset` within that shard.

    `df` must have a positive `size` column. Rows are sorted by `order_by` and their cumulative size
    is split into equal byte ranges. Each row goes to the range containing its midpoint, so a
    shard's size differs from the mean by less than the largest row. No step requires a whole shard
    in a single task.

    Null keys sort first. Ties are broken by a content hash, and duplicate rows each get their own
    slot. Some shards may be empty if there are too few rows or very large ones. Other columns pass
    through, but existing `shard`, `slot` and `byte_offset` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot", "byte_offset")
    tiebreaker_col = unique_column_name(df, "tie")
    content_hash = xxhash64(to_json(struct("*"))).alias("content")
    materialized_df = materialize(
        df.withColumn(
            tiebreaker_col,
            struct(content_hash, monotonically_increasing_id().alias("row")),
        )
    )
    total_bytes = materialized_df.agg(F.sum("size")).first()[0] or 1
    sharded_df = with_prefix_sums(
        materialized_df,
        [*order_by, tiebreaker_col],
        slot=lit(1),
        byte_offset=col("size"),
    )
    doubled_midpoint = "cast(2 * byte_offset + size AS DECIMAL(20))"
    sharded_df = sharded_df.drop(tiebreaker_col).withColumn(
        "shard",
        expr(f"cast({doubled_midpoint} * {num_shards} div {2 * total_bytes} AS INT)"),
    )
    start_col = unique_column_name(sharded_df, "first")
    shard_starts_df = sharded_df.groupBy("shard").agg(
        struct(*(F.min(name).alias(name) for name in ("slot", "byte_offset"))).alias(
            start_col
        )
    )
    return (
        sharded_df.join(broadcast(shard_starts_df), "shard")
        .withColumns(
            {name: col(name) - col(start_col)[name] for name in ("slot", "byte_offset")}
        )
        .drop(start_col)
    )


def write_shards(docs_df: DataFrame, num_shards: int, path: str) -> None:
    """Write the documents and their slots to the new directory `path`, partitioned by `shard`.

    A large shard spans multiple files, each sorted by slot.
    """
    sharded_df = assign_shards(docs_df.withColumn("size", record_size()), num_shards)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

"""Bounded, deterministic sampling for fitting small models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from simrec.llm.columns import unique_column_name

HASH_RANGE = 2**52


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest key hashes, independent of partitioning.

    Large tables are pre-filtered by hash to keep the final sort small.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(_sampling_hash(key) < fraction * HASH_RANGE)
        .orderBy(_sampling_hash(key), key)
        .limit(max_rows)
    )


def limit_by_bytes(
    sample_df: DataFrame, key: str, column: str, max_bytes: int
) -> DataFrame:
    """Limit an already bounded sample to whole rows totalling at most `max_bytes` in `column`."""
    size = coalesce(octet_length(column), lit(0))
    total_col = unique_column_name(sample_df, "total")
    window = Window.orderBy(_sampling_hash(key), key, column).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_df = sample_df.where(size <= max_bytes).withColumn(
        total_col, F.sum(size).over(window)
    )
    return cumulative_df.where(col(total_col) <= max_bytes).drop(total_col)


def _sampling_hash(key: str) -> Column:
    return pmod(xxhash64(key), lit(HASH_RANGE))

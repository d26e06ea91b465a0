"""Join helpers for narrow aggregate tables with a known upper bound on row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from simrec.llm.scratch import materialize
from simrec.operators.skew import join_totals

BROADCAST_ROWS_CONF = "spark.simrec.broadcastRows"


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    return max_rows <= int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, "500000"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if `max_rows` is within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(df, max_rows) else df


def join_key_totals(
    df: DataFrame, totals_df: DataFrame, join_key: str, max_keys: int
) -> DataFrame:
    """Join `df` to `totals_df`, whose `n` column holds the row count for each key.

    Use a broadcast join if `max_keys` is small enough, otherwise a shuffle join with hot keys salted.
    """
    if fits_broadcast(totals_df, max_keys):
        return df.join(broadcast(totals_df), join_key)
    return join_totals(df, materialize(totals_df), [join_key], "n")

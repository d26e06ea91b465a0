"""Exactly-once streaming writes to a store, and replay of stored rows as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from simrec.sources.filesystem import HadoopPath, ManagedFolder
from simrec.sources.store import Change, Store
from simrec.workspace import materialize, short_lived_tables


def start_updates(
    stream_df: DataFrame,
    store: Store,
    update_fn: Callable[[Change, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply `update_fn` to each micro-batch of a stateless stream, in one store transaction each.

    The batch ID is committed with the batch's writes, so a batch that Spark redelivers after a
    crash is skipped. The query runs at `trigger_interval`, such as "1 minute"; if omitted, it
    processes the available data and stops. The checkpoint is kept under the store's path.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.note("last_batch", -1):
            with short_lived_tables(store.spark), store.change() as change:
                update_fn(change, materialize(batch_df, store.spark))
                change.note("last_batch", batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store.path}/_stream")


def replay(
    df: DataFrame,
    order_col: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Backfill a streaming job from a table, in ascending ranges of the numeric `order_col`.

    Each batch is written to `landing_dir`. The job is then started on that directory, catches up
    and stops, so every batch after the first resumes from the job's checkpoint. Batches are
    published atomically, so an interrupted backfill resumes where it stopped.
    """
    spark = df.sparkSession
    first, last = (
        bound or 0 for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    for batch in range(num_batches):
        if not HadoopPath(spark, f"{landing_dir}/delivery-{batch}").exists():
            low, high = (
                first + (last - first + 1) * n // num_batches
                for n in (batch, batch + 1)
            )
            staging_dir = ManagedFolder(spark, landing_dir, "_draft")
            df.where(col(order_col).between(low, high - 1)).write.parquet(
                str(staging_dir)
            )
            staging_dir.move_to(f"{landing_dir}/delivery-{batch}")
        stream_df = spark.readStream.schema(df.schema).parquet(
            f"{landing_dir}/delivery-*"
        )
        start_query(stream_df).awaitTermination()

"""Batched join of requests to neighbour ratings that avoids shuffling a row per request and link.

Links are sorted to co-locate rows that share their largest neighbour, then split into batches. Each
batch receives the requests and ratings for its rows once. A request's votes are therefore produced
together, so they can be filtered to the selected neighbours or aggregated before the next shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest

from simrec.operators.ranking import add_monotonic_ids
from simrec.settings import get_task_count, get_tile_size

LINKS_PER_BATCH = 2_048


def join_votes_in_batches(
    requests: DataFrame, links: DataFrame, ratings: DataFrame, other_id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Join `requests` to `links` on row, then to `ratings` on neighbour_row and `other_id_col`.

    Returns the joined votes and the links that were skipped because they have too many requests
    or ratings for one batch. `requests` should be materialized.
    """
    spark = requests.sparkSession
    tile_size = get_tile_size(requests.sparkSession)
    sort_key = "shiftleft(neighbour_size, 24) + pmod(hash(neighbour_row), 16777216)"
    row_stats = links.groupBy("row").agg(
        expr(f"max(if(neighbour_size > {tile_size}, 0, {sort_key})) home")
    )
    row_stats = row_stats.join(
        requests.groupBy("row").agg(count("*").alias("asks")), "row"
    )
    indexed = add_monotonic_ids(
        links.join(row_stats, "row"), ["home", "row", "neighbour_row"], "position"
    )
    fits_batch = greatest("asks", "neighbour_size") <= tile_size
    batched = indexed.where(fits_batch).selectExpr(
        *links.columns, f"position DIV {LINKS_PER_BATCH} batch"
    )

    def replicate_to_batches(df: DataFrame, row_col: str) -> DataFrame:
        return (
            batched.selectExpr("batch AS for_batch", row_col)
            .distinct()
            .join(df, row_col)
        )

    rating_key = ["neighbour_row", other_id_col]
    request_cols = requests.columns
    rating_cols = [*rating_key, "neighbour_stars"]
    schema = (
        requests.join(links, "row").join(ratings.select(rating_cols), rating_key).schema
    )

    def join_batch(batch: pa.Table, batch_inputs: pa.Table) -> pa.Table:
        for columns, join_key in ((request_cols, "row"), (rating_cols, rating_key)):
            lookup = batch_inputs.select(columns).drop_null()
            batch = batch.join(lookup, join_key, join_type="inner", use_threads=False)
        return batch.select(schema.names)

    replicated = replicate_to_batches(requests, "row").unionByName(
        replicate_to_batches(ratings.select(rating_cols), "neighbour_row"),
        allowMissingColumns=True,
    )
    # Both sides derive from `links`, so re-alias the columns to avoid ambiguous references.
    replicated = replicated.toDF(*replicated.columns)
    left, right = (
        df.repartition(get_task_count(spark), key).groupBy(key)
        for df, key in ((batched, "batch"), (replicated, "for_batch"))
    )
    votes = left.cogroup(right).applyInArrow(join_batch, schema)
    return votes, indexed.where(~fits_batch).select(links.columns)

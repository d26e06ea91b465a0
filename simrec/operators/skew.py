"""Skew handling: spread hot keys across tasks. The joins return the same rows as a plain join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from simrec.settings import get_hot_key_threshold, get_task_count, get_tile_size
from simrec.workspace import materialize

# At most this many keys are salted, which bounds the size of the hot key broadcast. Any remaining
# key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# More salts per key than this multiple of the task count would not balance the load any further.
SALTS_PER_TASK = 32
# A key over a row limit is split into salt buckets of about limit / SALTS_PER_ROW_LIMIT rows.
SALTS_PER_ROW_LIMIT = 10
# Below this input size, adaptive query execution would run a join in too few tasks.
SMALL_INPUT_BYTES = 32 * 2**20
# A task can safely build a hash table from this much compressed Parquet.
HASH_TABLE_BYTES = 10 * 2**20
MIN_BYTES_PER_ROW = 10


def get_max_size(df: DataFrame, size: str) -> int:
    """Return the maximum of the `size` column, or 0 if `df` is empty."""
    return df.agg(F.max(size)).first()[0] or 0


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
    max_size: int | None = None,
    all_totals: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to the per-key `totals`, whose `size` column holds each key's row count.

    The rows of a hot key are salted, and its totals row is replicated to each salt. `totals`
    should be cheap to read again. `how` is "inner" or "left". Passing `max_size` avoids a scan of
    the totals. If `totals` covers only some keys, pass `all_totals` too: an unmatched hot key
    would still send all its rows to one task.
    """
    keys = list(keys)
    threshold = get_hot_key_threshold(df.sparkSession)
    hot_keys = (totals if all_totals is None else all_totals).where(
        f"{size} > {threshold}"
    )
    is_balanced = hot_keys.isEmpty() if max_size is None else max_size <= threshold
    if is_balanced:
        return df.join(totals, keys, how)
    hot_keys = hot_keys.orderBy(desc(size), *keys).limit(MAX_HOT_KEYS)
    hot_keys = broadcast(
        hot_keys.selectExpr(*keys, f"{_salt_count_sql(df, size, threshold)} AS _salts")
    )
    salted = _add_salt(df.join(hot_keys, keys, "left"), "coalesce(_salts, 1)").drop(
        "_salts"
    )
    replicated = _explode_salts(
        totals.join(hot_keys, keys, "left"), "coalesce(_salts, 1)"
    ).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return (`key`, uses) for keys with too many rows for one task, or None if there are none.

    Counting is skipped if the table is too small to contain a hot key.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    if fits_in_one_task(df):
        return None
    counts = df.groupBy(key).agg(count("*").alias("uses"))
    hot_keys = materialize(counts.where(col("uses") > threshold))
    return None if hot_keys.isEmpty() else hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the `hot_keys` of `left` (see `find_hot_keys`).

    `right` may contain duplicate keys.
    """
    if hot_keys is None:
        return left.join(right, key, how)
    return join_totals(
        left, right, [key], "uses", how, all_totals=hot_keys.toDF(key, "uses")
    )


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add the size of each row's group, without shuffling a group to one task as a window does."""
    group_sizes = materialize(df.groupBy(*keys).agg(count("*").alias(output_col)))
    return join_totals(df, group_sizes, keys, output_col)


def split_join(
    copied: DataFrame, split: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run a salted many-to-many inner join.

    Adaptive query execution sizes tasks by their input, so it misses a key with few rows but high
    fan-out. Here each key of `split` is salted into small buckets, and the matching rows of
    `copied` are replicated to every bucket. No replicated row then matches more than a few hundred
    others, so input size is a good proxy for work.

    Both sides have the column `size`: an upper bound on the key's row count in `split`, constant
    within each key.
    """
    salt_count = _salt_count_sql(split, size, get_tile_size(split.sparkSession))
    sides = [
        _explode_salts(copied, salt_count),
        _add_salt(split, salt_count).drop(size),
    ]
    keys = [*keys, "_salt"]
    if estimated_bytes(split) < SMALL_INPUT_BYTES:
        sides = [
            side.repartition(get_task_count(split.sparkSession), *keys)
            for side in sides
        ]
    return sides[0].join(sides[1].hint("merge"), keys).drop("_salt")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller side, when safe, to avoid sorting the larger side.

    No hint is added if the table fits in one task (left to Spark's broadcast join) or if its
    partitions would be too large for a hash table (left to a sort-merge join).
    """
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_shuffle_hash = (
        HASH_TABLE_BYTES < estimated_bytes(df) < HASH_TABLE_BYTES * partition_count
    )
    return df.hint("shuffle_hash") if use_shuffle_hash else df


def explode_range(df: DataFrame, end_expr: str, output_col: str) -> DataFrame:
    """Repeat each row with the numbers from 1 to the positive SQL expression `end_expr`.

    Long ranges are split into chunks that are distributed across tasks.
    """
    chunk_size = get_tile_size(df.sparkSession)
    chunks = df.selectExpr(
        "*", f"explode(sequence(1, {end_expr}, {chunk_size})) AS _from"
    )
    return chunks.repartition(
        get_task_count(df.sparkSession), *chunks.columns
    ).selectExpr(
        *df.columns,
        f"explode(sequence(_from, least({end_expr}, _from + {chunk_size - 1}))) AS {output_col}",
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input is already split into enough partitions.
    """
    if estimated_bytes(df) >= SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def range_partition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition a large input by `keys`, replacing the shuffle needed to group by them.

    This co-locates rows with the same leading key, so later aggregations on that key are mostly
    done map-side. A hot leading key still spans several partitions.
    """
    return (
        df if estimated_bytes(df) < SMALL_INPUT_BYTES else df.repartitionByRange(*keys)
    )


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is too small to exceed one task's row limit."""
    return (
        estimated_bytes(df) < get_hot_key_threshold(df.sparkSession) * MIN_BYTES_PER_ROW
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for files is their size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _salt_count_sql(df: DataFrame, size: str, row_limit: int) -> str:
    max_salts = SALTS_PER_TASK * get_task_count(df.sparkSession)
    return (
        f"least(ceil({size} / {max(1, row_limit // SALTS_PER_ROW_LIMIT)}), {max_salts})"
    )


def _add_salt(df: DataFrame, salt_count: str) -> DataFrame:
    """Add `_salt` from a hash of the row's content, which must be identical across task retries."""
    return df.selectExpr(
        "*", f"if({salt_count} > 1, pmod(xxhash64(*), {salt_count}), 0) AS _salt"
    )


def _explode_salts(df: DataFrame, salt_count: str) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {salt_count} - 1)) AS _salt")

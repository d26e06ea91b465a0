"""Bloom filter pruning of rows that cannot match, applied before a shuffle.

Each target key sets a few bits in a size-bounded Bloom filter, which is broadcast. There are no
false negatives, and the false positive rate rises once the filter is saturated. An exact join or
aggregation always follows, so the filter only affects shuffle volume, never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from simrec.operators.skew import MIN_BYTES_PER_ROW, estimated_bytes
from simrec.settings import get_hot_key_threshold
from simrec.workspace import materialize, short_lived_tables

# These settings give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_WORDS = 2**21
# Below this many tasks' worth of input, shuffling is faster than building a filter.
UNFILTERED_TASKS = 4

# Number of hash bits needed to select a bit position in a 64-bit word.
_PLACE_BITS = 6


class KeyFilter:
    """A Bloom filter on the `keys` columns, built from the target keys' distinct `_hash` values."""

    def __init__(self, hashes: DataFrame, keys: Sequence[str]):
        self._keys = keys
        with short_lived_tables(hashes.sparkSession) as retain:
            hashes = materialize(hashes)
            num_keys = hashes.count()
            num_words = min(MAX_WORDS, num_keys // KEYS_PER_WORD + 1)
            mask_sql = _bloom_mask_sql(max(1, num_keys / num_words))
            word_sql = (
                f"pmod(shiftright(_hash, {_PLACE_BITS * BITS_PER_KEY}), {num_words})"
            )
            by_word = hashes.groupBy(expr(f"{word_sql} AS _word"))
            self._words = retain(by_word.agg(expr(f"bit_or({mask_sql}) AS _bits")))
        self._passes = expr(f"_word = {word_sql} AND (~_bits & ({mask_sql})) = 0")

    @classmethod
    def of(cls, keys_df: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter from `keys_df`, whose key types must match those of the filtered rows."""
        return cls(keys_df.select(_hash(keys)).distinct(), keys)

    @classmethod
    def of_frequent(
        cls, df: DataFrame, keys: Sequence[str], min_count: int
    ) -> "KeyFilter":
        """Build a filter for keys with at least `min_count` rows, shuffling only their hashes."""
        counts = df.groupBy(_hash(keys)).count()
        return cls(counts.where(col("count") >= min_count).drop("count"), keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key cannot be."""
        hashed = df.select("*", _hash(self._keys))
        probed = hashed.join(broadcast(self._words), self._passes, "left")
        passed = probed.where("_bits IS NOT NULL")
        rejected = probed.where("_bits IS NULL")
        return passed.select(df.columns), rejected.select(df.columns)


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus false positives. Adds one scan of `keys_df`."""
    return df if _is_small(df) else KeyFilter.of(keys_df, keys).split(df)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `bloom_filter_rows` keeps and those it rejects."""
    return (df, df.limit(0)) if _is_small(df) else KeyFilter.of(keys_df, keys).split(df)


def sparse_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with most unmatched rows bypassing the shuffle. Scans both inputs twice."""
    if _is_small(df):
        return df.join(lookup, list(keys), "left")
    passed, rejected = KeyFilter.of(lookup, keys).split(df)
    return passed.join(lookup, list(keys), "left").unionByName(
        rejected, allowMissingColumns=True
    )


def prune_rare_keys(df: DataFrame, keys: Sequence[str], min_count: int) -> DataFrame:
    """Keep rows whose key occurs at least `min_count` times, plus false positives.

    The result is materialized if the filter is applied.
    """
    if min_count <= 1 or _is_small(df):
        return df
    return materialize(KeyFilter.of_frequent(df, keys, min_count).split(df)[0])


def resolve_duplicates(
    df: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `deduplicate(df)` with most unique-key rows bypassing its shuffle.

    `deduplicate` must group by `keys` and, for a key with a single row, may only drop columns.
    `df` should be cheap to rescan.
    """
    if _is_small(df):
        return deduplicate(df)
    # Nearly all hashes are distinct, so map-side partial aggregation would only waste memory.
    counts = df.select(_hash(keys)).repartition("_hash").groupBy("_hash").count()
    candidates, unique = KeyFilter(counts.where("count > 1").drop("count"), keys).split(
        df
    )
    deduplicated = deduplicate(candidates)
    return unique.select(deduplicated.columns).union(deduplicated)


def choose_join_key(df: DataFrame, values: DataFrame, key: str) -> Column:
    """Return the hash of `key`, or `key` if `df` is small or its distinct `values` collide."""
    if (
        _is_small(df)
        or not values.groupBy(_hash([key])).count().where("count > 1").isEmpty()
    ):
        return col(key)
    return _hash([key])


def collision_free_hash(values: DataFrame, key: str) -> Column:
    """Return a BIGINT hash of `key`, verified to be collision-free over its distinct `values`."""
    seed = 0
    while True:
        key_hash = xxhash64(lit(seed), key)
        if values.groupBy(key_hash).count().where("count > 1").isEmpty():
            return key_hash
        seed += 1


def _hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_hash")


def _bloom_mask_sql(keys_per_word: float) -> str:
    """Return SQL for the bits `_hash` sets in its word. Fewer bits suit a saturated filter."""
    num_bits = min(
        BITS_PER_KEY, max(1, round(math.log(2) * 2**_PLACE_BITS / keys_per_word))
    )
    positions = (
        f"int(shiftright(_hash, {_PLACE_BITS * n}) & 63)" for n in range(num_bits)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in positions)


def _is_small(df: DataFrame) -> bool:
    task_bytes = get_hot_key_threshold(df.sparkSession) * MIN_BYTES_PER_ROW
    return estimated_bytes(df) < UNFILTERED_TASKS * task_bytes

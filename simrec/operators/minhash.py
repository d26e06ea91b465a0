"""MinHash signatures, and the bucket statistics and similarity estimates derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, xxhash64

from simrec.functions.hashing import (
    Banding,
    HashFamily,
    LinearFamily,
    estimate_jaccard,
    signature_value_jaccard,
)
from simrec.functions.measures import pair_count
from simrec.operators.indexing import index_distinct_values
from simrec.operators.overlap import OverlapThreshold
from simrec.operators.pairs import select_pair_side
from simrec.operators.skew import join_totals
from simrec.settings import get_task_count


@dataclass(frozen=True)
class Numbering:
    """A mapping from elements to the indices 0 to `universe` - 1 that a linear family hashes."""

    table: (
        DataFrame  # the element, its index (`number`), and how many `sets` contain it
    )
    universe: int

    @classmethod
    def of(cls, entries: DataFrame, key: str) -> "Numbering":
        table = index_distinct_values(entries, key, "number", "sets")
        return cls(table, table.count())


def signatures(
    entries: DataFrame,
    id_col: str,
    key: str,
    family: HashFamily,
    numbering: Numbering | None = None,
    is_small: Column | None = None,
) -> DataFrame:
    """Compute (`id_col`, size, signature) from distinct (`id_col`, `key`) pairs.

    All minima are computed in one aggregation with a map-side combine, so large sets cause no skew.
    A linear family indexes the keys in bytewise order unless `numbering` is given, in which case
    keys missing from it are skipped.

    A long signature is larger than most sets, so sets flagged by `is_small` are repartitioned by id
    first to avoid shuffling their signatures.
    """
    entries = entries.select(
        id_col, key, *([] if is_small is None else [is_small.alias("is_small")])
    )
    if isinstance(family, LinearFamily):
        numbering = numbering or Numbering.of(entries, key)
        elements = join_totals(entries, numbering.table, [key], "sets")
        hashes = family.hashes("number", numbering.universe)
    else:
        elements = entries.withColumn("digest", xxhash64(key))
        hashes = family.hashes("digest")
    minima = ", ".join(f"min({hash_sql})" for hash_sql in hashes)
    aggs = count("*").alias("size"), expr(f"array({minima})").alias("signature")
    if is_small is None:
        return elements.groupBy(id_col).agg(*aggs)
    small = elements.where("is_small").repartition(
        get_task_count(entries.sparkSession), id_col
    )
    large = elements.where("NOT is_small")
    return small.groupBy(id_col).agg(*aggs).union(large.groupBy(id_col).agg(*aggs))


def join_signatures(
    pairs: DataFrame, signatures_df: DataFrame, id_col: str, *extra_cols: str
) -> DataFrame:
    """Join the signature and `extra_cols` for both sides, dropping pairs with an unknown id."""
    for side in (1, 2):
        pairs = pairs.join(
            select_pair_side(signatures_df, side, id_col, "signature", *extra_cols),
            f"{id_col}_{side}",
        )
    return pairs


def band_bucket_stats(
    signatures_df: DataFrame, banding: Banding, copies_sql: str = "1"
) -> DataFrame:
    """Compute bucket sizes and pair counts per band, without generating the pairs.

    `copies_sql` is a SQL expression for the number of sets that each signature represents.
    """
    return (
        signatures_df.select(banding.buckets(), expr(copies_sql).alias("copies"))
        .groupBy("band", "bucket")
        .agg(F.sum("copies").alias("members"))
        .groupBy("band")
        .agg(
            count("*").alias("buckets"),
            count_if(col("members") > 1).alias("shared_buckets"),
            F.max("members").alias("largest_bucket"),
            F.sum(pair_count("members")).alias("bucket_pairs"),
        )
    )


def estimate_pair_similarity(
    pairs: DataFrame,
    signatures_df: DataFrame,
    id_col: str,
    banding: Banding,
    threshold: OverlapThreshold,
) -> DataFrame:
    """Add two similarity estimates and an `accepted` flag to each pair.

    A pair is `accepted` if it matches on a band, its signatures share enough values, and its sizes
    can meet `threshold`.
    """
    is_accepted = (
        banding.first_band().isNotNull()
        & (signature_value_jaccard() >= threshold.min_jaccard)
        & expr(threshold.is_possible())
    )
    joined = pairs
    for side in (1, 2):
        # Large sets are the likely hot keys in an externally supplied list of pairs.
        side_df = select_pair_side(signatures_df, side, id_col, "signature", "size")
        joined = join_totals(joined, side_df, [f"{id_col}_{side}"], f"size_{side}")
    return joined.select(
        *pairs.columns,
        estimate_jaccard().alias("equal_share"),
        signature_value_jaccard().alias("value_jaccard"),
        is_accepted.alias("accepted"),
    )

"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of `target / source_size`. These counts are summed
cumulatively within a source, starting from a seeded random offset, and a document is sampled once
for each integer its interval crosses. Its copy count is thus the expected count rounded down or up.

Documents are sorted by size within each source. This samples long and short documents evenly, and
the sampled word count differs from the target by less than the source's longest document.

Only scalars are collected to the driver, so there is no limit on the number of sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from simrec.llm.columns import null_to_empty, word_count
from simrec.llm.joins import broadcast_if_small
from simrec.llm.prefix_sums import with_prefix_sums
from simrec.llm.scratch import materialize
from simrec.operators.skew import join_totals

# Expected copy counts use fixed-point arithmetic, so their sums are exact in any order.
FIXED_POINT_SCALE = 10**12

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of `docs` to include in the mix.

    A budget of `fraction` times the total word count is split across sources by weight. Each target
    is capped at `max_copies` times the source size, and any excess is redistributed to the other
    sources up to their own caps.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies` and
    the sampled word count `taken`. Null text has size 0, null is treated as a separate source, and
    a source with no words contributes nothing. Duplicate rows are sampled individually; other
    columns are ignored. The result depends on the seed and the data, not on row order or
    partitioning.
    """
    sampled = _systematic_sample(
        docs, struct("doc_id", "source"), weights, fraction, max_copies, seed
    )
    return sampled.selectExpr(
        "row.*", "size", "source_size", "target", "copies", "copies * size AS taken"
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, preserving all columns.

    The sort carries row IDs instead of text; a single join attaches the copy counts to the documents.
    """
    row_id = monotonically_increasing_id().alias("row")
    indexed_docs = materialize(docs.select(row_id, struct("*").alias("doc")))
    sampling_input = indexed_docs.select("row", "doc.doc_id", "doc.text", "doc.source")
    sampled = _systematic_sample(
        sampling_input, col("row"), weights, fraction, max_copies, seed
    )
    copy_counts = broadcast_if_small(
        sampled.where("copies > 0").select("row", "copies"), indexed_docs.count()
    )
    return indexed_docs.join(copy_counts, "row").selectExpr(
        "inline(array_repeat(doc, int(copies)))"
    )


def _systematic_sample(
    docs: DataFrame,
    row_key: Column,
    weights: Weights,
    fraction: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or fraction < 0 or max_copies < 1:
        raise ValueError(
            "weights and share may not be negative, and max_copies is at least 1"
        )
    doc_sizes = materialize(
        docs.select(
            row_key.alias("row"),
            _source_sort_key(col("source")).alias("key"),
            word_count(null_to_empty("text")).alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
            monotonically_increasing_id().alias("repeat"),
        )
    )
    sources = _with_sampling_rates(
        _with_targets(_weighted_sources(doc_sizes, weights), fraction, max_copies), seed
    )
    with_rates = join_totals(doc_sizes, sources, ["key"], "n_docs")
    cumulative = with_prefix_sums(
        with_rates, ["key", "size", "draw", "repeat"], before=col("expected")
    )
    start = "before - source_start + random_offset"
    return cumulative.withColumn(
        "copies",
        expr(
            f"({start} + expected) div {FIXED_POINT_SCALE} - ({start}) div {FIXED_POINT_SCALE}"
        ),
    )


def _source_sort_key(source: Column) -> Column:
    """Build a non-null key that sorts by source, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    if isinstance(weights, Mapping):
        weight_map = map_from_arrays(
            array(*(_source_sort_key(lit(name)) for name in weights)),
            lit([float(weight) for weight in weights.values()]),
        )
        return materialize(
            sources.withColumn("weight", coalesce(weight_map[col("key")], lit(0)))
        )
    weight_array = lit([float(weight) for weight in weights])
    ranked = with_prefix_sums(sources, ["key"], rank=lit(1))
    weight = weight_array[(col("rank") % len(weights)).cast("int")]
    return materialize(ranked.withColumn("weight", weight).drop("rank"))


def _with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling, redistributing the excess of capped sources."""
    max_words = (col("source_size") * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size") * max_copies).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 14)"))),
        ).first()
        next_words_per_weight = (
            (fraction * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _with_sampling_rates(sources: DataFrame, seed: int) -> DataFrame:
    """Add `expected` copies per document, their sum over preceding sources, and a random offset."""
    rate = coalesce(try_divide("target", "source_size"), lit(0))
    with_rates = sources.withColumns(
        {
            "expected": F.round(rate * FIXED_POINT_SCALE).cast("decimal(18)"),
            "random_offset": pmod(xxhash64(lit(seed), "key"), lit(FIXED_POINT_SCALE)),
        }
    )
    return materialize(
        with_prefix_sums(
            with_rates, ["key"], source_start=col("expected") * col("n_docs")
        )
    )

"""Exact set similarity join using prefix filtering.

Order all keys by descending frequency. Two rows with `needed` keys in common still share
`needed - s` of them after each has dropped its `s` most frequent keys. So candidates come from rare
keys alone: a business that everyone rates generates no candidate pairs. Only the candidates are
then verified in full. See Bayardo, Ma and Srikant, "Scaling up all pairs similarity search" (2007),
and Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, greatest, struct

from simrec.functions.block_kernels import measure_batch
from simrec.functions.measures import jaccard, pearson
from simrec.operators.key_filter import bloom_filter_rows
from simrec.operators.matrix import SparseMatrix
from simrec.operators.pairs import select_pair_side, canonicalize_pairs
from simrec.operators.ranking import add_monotonic_ids
from simrec.operators.skew import (
    fits_in_one_task,
    with_join_hint,
    join_totals,
    split_join,
)
from simrec.settings import get_task_count, get_tile_size
from simrec.workspace import materialize, short_lived_tables

# One in this many of the required keys must match in the prefixes before a pair is verified.
# Requiring a few matches instead of one lengthens the prefixes slightly and prunes most false
# positives.
EVIDENCE_ONE_IN = 8
PAIRS_PER_BATCH = 2_048
# If more than this fraction of the entries is touched, flagging them costs more than it saves.
MARKED_SHARE = 0.5

ROW_PAIR = ["row_1", "row_2", "size_1", "size_2"]


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum overlap and Jaccard similarity for a pair of rows. Both thresholds are inclusive."""

    min_common: int = 1
    min_jaccard: float = 0.0

    def __post_init__(self):
        if self.min_common < 1 or not 0 <= self.min_jaccard <= 1:
            raise ValueError(
                f"need min_common >= 1 and min_jaccard from 0 to 1, not {self}"
            )

    def needed(self, size_1: str = "size_1", size_2: str = "size_2") -> str:
        """Return SQL for the minimum overlap between rows of these two sizes."""
        return self._at_least(self._share / (1 + self._share), f"{size_1} + {size_2}")

    def needed_by(self, size: str) -> str:
        """Return SQL for the minimum overlap between a row of this size and a row of any size."""
        return self._at_least(self._share, size)

    def is_met(self) -> str:
        """Return a SQL predicate for whether a measured pair meets the threshold."""
        return f"common >= {self.needed()}"

    def is_possible(self) -> str:
        """Return a SQL predicate for whether a pair's sizes allow it to meet the threshold."""
        return f"least(size_1, size_2) >= {self.needed()}"

    @property
    def _share(self) -> Fraction:
        return Fraction(self.min_jaccard).limit_denominator(1_000_000)

    def _at_least(self, ratio: Fraction, size: str) -> str:
        """Return SQL for max(min_common, ceil(ratio * size)).

        Integer arithmetic avoids dropping a pair that lies exactly on the threshold.
        """
        numerator, denominator = ratio.as_integer_ratio()
        return f"greatest({self.min_common}, ({numerator} * ({size}) + {denominator - 1}) DIV {denominator})"


HALF_SHARED = OverlapThreshold(min_jaccard=0.5)


def find_overlapping_ids(
    matrix: SparseMatrix, rule: OverlapThreshold, touching: DataFrame | None = None
) -> DataFrame:
    """Return all id pairs meeting `rule`, with sizes, common, jaccard and, for values, correlation.

    If `touching` is given, pairs that involve none of its ids may be omitted.
    """
    pairs = find_overlapping_rows(matrix, rule, touching)
    return matrix.id_pairs(pairs).withColumn("jaccard", jaccard())


def find_overlapping_rows(
    matrix: SparseMatrix, rule: OverlapThreshold, touching: DataFrame | None = None
) -> DataFrame:
    """Return the measured row pairs that meet `rule`, including self-pairs for shared rows."""
    cells = matrix.ranked_cells
    if touching is not None and not fits_in_one_task(matrix.entries):
        touching = touching if matrix.share_of(touching) <= MARKED_SHARE else None
    candidates = prefix_filter_candidates(
        cells if touching is None else matrix.marking(touching), rule
    )
    if fits_in_one_task(matrix.entries):
        return matrix.with_copy_pairs(measure(candidates, cells)).where(rule.is_met())
    with short_lived_tables(matrix.spark) as materialize_result:
        measured = matrix.with_copy_pairs(measure_in_batches(candidates, cells))
        return materialize_result(measured.where(rule.is_met()))


def prefix_filter_candidates(
    ranked_cells: DataFrame, rule: OverlapThreshold
) -> DataFrame:
    """Return a superset of the pairs of different rows that meet `rule`, smaller row first.

    If the cells have a `touched` column, pairs of two untouched rows are skipped.
    """

    def join_prefixes(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        left, right = (
            select_pair_side(
                cells, side, "row", "size", "depth", shared=("col", "popularity")
            )
            for side, cells in ((1, smaller), (2, larger))
        )
        return split_join(left, right, ["col"], "popularity")

    prefixes = ranked_cells.where(
        f"depth > {_suffix_length_sql(rule.needed_by('size'))}"
    )
    # Against a row at least as large, the minimum overlap is higher, so a shorter prefix suffices.
    short_prefixes = ranked_cells.where(
        f"depth > {_suffix_length_sql(rule.needed('size', 'size'))}"
    )
    if "touched" in ranked_cells.columns:
        matches = join_prefixes(short_prefixes.where("touched"), prefixes)
        matches = matches.union(
            join_prefixes(
                short_prefixes.where("NOT touched"), prefixes.where("touched")
            )
        )
    else:
        matches = join_prefixes(short_prefixes, prefixes)
    return (
        matches.where("size_1 < size_2 OR (size_1 = size_2 AND row_1 < row_2)")
        .where(
            f"{rule.is_possible()} AND least(depth_1, depth_2) > {_suffix_length_sql(rule.needed())}"
        )
        .groupBy(ROW_PAIR)
        .agg(count("*").alias("evidence"))
        .where(f"evidence > {rule.needed()} DIV {EVIDENCE_ONE_IN}")
        .drop("evidence")
    )


def measure(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `common` and, if the cells have values, `correlation` to distinct pairs of rows.

    The cells of the smaller row are looked up in the larger one, so the smaller row bounds the
    cost. Pairs with no overlap are dropped.
    """
    value_cols = ["value"] if "value" in cells.columns else []
    probe_cells = select_pair_side(
        cells, 1, "row", "size", *value_cols, shared=("col",)
    )
    lookup_cells = with_join_hint(
        select_pair_side(cells, 2, "row", *value_cols, shared=("col",))
    )
    ordered_pairs = canonicalize_pairs(pairs.select(ROW_PAIR), "size")
    common_cells = split_join(ordered_pairs, probe_cells, ["row_1"], "size_1").join(
        lookup_cells, ["row_2", "col"]
    )
    return common_cells.groupBy(ROW_PAIR).agg(
        count("*").alias("common"),
        *([pearson("value_1", "value_2").alias("correlation")] if value_cols else []),
    )


def measure_in_batches(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Like `measure`, for the cells of a matrix, without shuffling a record per pair and cell.

    Pairs are split into batches, and each batch receives its rows once, as arrays. Rows with the
    same largest neighbour tend to share other neighbours too, so their pairs are co-located. Pairs
    with a row that is too long for an array fall back to `measure`.
    """
    spark = pairs.sparkSession
    max_array_size = get_tile_size(pairs.sparkSession)
    pairs = materialize(canonicalize_pairs(pairs.select(ROW_PAIR), "size"))
    small_pairs = pairs.where(f"size_2 <= {max_array_size}")
    large_pairs = pairs.where(f"size_2 > {max_array_size}")
    locality_key = expr(
        "max(shiftleft(size_2, 24) + pmod(hash(row_2), 16777216)) AS home"
    )
    row_stats = materialize(
        small_pairs.groupBy("row_1").agg(locality_key, count("*").alias("partners"))
    )
    small_pairs = join_totals(small_pairs, row_stats, ["row_1"], "partners").drop(
        "partners"
    )
    batched_pairs = add_monotonic_ids(
        small_pairs, ["home", "row_1", "row_2"], "position"
    ).selectExpr(*ROW_PAIR, f"position DIV {PAIRS_PER_BATCH} AS batch")
    value_cols = ["value"] if "value" in cells.columns else []
    cell_array = collect_list(struct("col", *value_cols)).alias("cells")
    required_rows = batched_pairs.selectExpr(
        "batch AS for_batch", "explode(array(row_1, row_2)) AS row"
    )
    row_vectors = (
        bloom_filter_rows(cells, required_rows, ["row"])
        .where(f"size <= {max_array_size}")
        .groupBy("row")
        .agg(cell_array)
    )
    row_vectors = row_vectors.select(
        "row", *(f"cells.{name}" for name in ["col", *value_cols])
    )
    left, right = (
        side.repartition(get_task_count(spark), key).groupBy(key)
        for side, key in (
            (batched_pairs, "batch"),
            (required_rows.distinct().join(row_vectors, "row"), "for_batch"),
        )
    )
    fields = [f"{name} BIGINT" for name in [*ROW_PAIR, "common"]]
    schema = ", ".join([*fields, "correlation DOUBLE"] if value_cols else fields)
    measured = left.cogroup(right).applyInArrow(measure_batch, schema)
    return (
        measured
        if large_pairs.isEmpty()
        else measured.union(measure(large_pairs, cells))
    )


def measure_candidate_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Like `measure`, for a large candidate list. Pairs with no overlap may be retained.

    Small sets are intersected as arrays, shuffling one record per pair instead of one per element.
    """
    if "value" in cells.columns:
        return measure(pairs, cells)
    max_array_size = get_tile_size(pairs.sparkSession)
    pairs = materialize(pairs)
    is_small_pair = greatest("size_1", "size_2") <= max_array_size
    key_sets = (
        cells.where(f"size <= {max_array_size}")
        .groupBy("row")
        .agg(collect_list("col").alias("cols"))
    )
    key_sets = materialize(key_sets)
    small_pairs = pairs.where(is_small_pair)
    for side in (1, 2):
        small_pairs = small_pairs.join(
            select_pair_side(key_sets, side, "row", "cols"), f"row_{side}"
        )
    small_pairs = small_pairs.selectExpr(
        *ROW_PAIR, "bigint(size(array_intersect(cols_1, cols_2))) AS common"
    )
    large_pairs = pairs.where(~is_small_pair)
    return (
        small_pairs
        if large_pairs.isEmpty()
        else small_pairs.union(measure(large_pairs, cells))
    )


def measure_listed_pairs(
    pairs: DataFrame, entries: DataFrame, id: str, key: str, value: str | None = None
) -> DataFrame:
    """Add size_1, size_2, common and, with `value`, correlation to distinct, canonical id pairs.

    An unknown id has size 0, and the correlation is null for pairs with no overlap.
    """
    row_pairs = materialize(pairs.selectExpr(f"{id}_1 AS row_1", f"{id}_2 AS row_2"))
    value_exprs = [f"{value} AS value"] if value else []
    cells = entries.selectExpr(f"{id} AS row", f"{key} AS col", *value_exprs)
    required_rows = row_pairs.selectExpr("explode(array(row_1, row_2)) AS row")
    row_sizes = materialize(cells.groupBy("row").agg(count("*").alias("size")))
    required_rows = row_sizes.join(required_rows, "row", "left_semi")
    cells = join_totals(cells, required_rows, ["row"], "size", all_totals=row_sizes)
    for side in (1, 2):
        side_sizes = select_pair_side(row_sizes, side, "row", "size")
        row_pairs = join_totals(
            row_pairs, side_sizes, [f"row_{side}"], f"size_{side}", "left"
        )
    measured = canonicalize_pairs(measure(row_pairs.dropna(), cells), "row").drop(
        "size_1", "size_2"
    )
    return (
        row_pairs.join(measured, ["row_1", "row_2"], "left")
        .fillna(0, ["size_1", "size_2", "common"])
        .withColumnsRenamed({"row_1": f"{id}_1", "row_2": f"{id}_2"})
    )


def _suffix_length_sql(min_overlap: str) -> str:
    """Return SQL for the number of most frequent keys that a row excludes from its prefix."""
    return f"({min_overlap} - {min_overlap} DIV {EVIDENCE_ONE_IN} - 1)"

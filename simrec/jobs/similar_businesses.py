"""File-based jobs that find and evaluate pairs of businesses with similar sets of raters."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from simrec.concurrency import run_concurrently
from simrec.functions.hashing import Banding
from simrec.jobs.ingest import load_lines, quarantine
from simrec.jobs.result import JobResult
from simrec.operators.evaluation import evaluate_pairs
from simrec.operators.listings import as_similar_pairs, build_rater_sets
from simrec.operators.lsh import (
    IS_CANDIDATE,
    MIN_CANDIDATE_PROBABILITY,
    choose_banding,
    find_similar_id_pairs,
    find_exact_row_pairs_with_band,
)
from simrec.operators.matrix import SparseMatrix
from simrec.operators.overlap import HALF_SHARED, OverlapThreshold, find_overlapping_ids
from simrec.operators.parsing import typed_rows
from simrec.sources.csv_files import read_pairs, write_pairs
from simrec.sources.delivery import delivery, run_records
from simrec.sources.lines import require_inputs
from simrec.workspace import materialize, short_lived_tables

log = logging.getLogger(__name__)


def find_similar_businesses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    threshold: float = 0.5,
    banding: Banding | Literal["seeded"] | None = "seeded",
) -> JobResult:
    """Write the business pairs with a Jaccard similarity of at least `threshold` as sorted CSV.

    Candidates come from MinHash LSH and are verified exactly. By default the banding is chosen for
    the threshold; `banding=None` runs an exact search. Invalid lines are quarantined and counted.
    Part files are placed directly under `output_path` and are only replaced by a successful run.
    """
    min_overlap = OverlapThreshold(min_jaccard=threshold)
    require_inputs(spark, input_path)
    if banding == "seeded":
        banding = choose_banding(threshold)
    elif (
        banding
        and (recall := banding.catch_chance(threshold)) < MIN_CANDIDATE_PROBABILITY
    ):
        log.warning(
            "these bands find about %.0f%% of the pairs at the threshold", 100 * recall
        )
    with (
        short_lived_tables(spark) as retain,
        run_records(spark, output_path).change() as txn,
        delivery(spark, output_path) as staging_dir,
    ):
        lines = load_lines(spark, input_path, with_stars=False)

        def find_pairs() -> DataFrame:
            sets = build_rater_sets(typed_rows(lines))
            id_pairs = (
                find_similar_id_pairs(sets, banding, min_overlap)
                if banding
                else find_overlapping_ids(sets, min_overlap)
            )
            return retain(as_similar_pairs(id_pairs))

        pairs, counts = run_concurrently(
            spark, find_pairs, lambda: quarantine(txn, "input", lines)
        )
        write_pairs(pairs, staging_dir)
        report = {"lines": counts, "pairs": pairs.count()}
        txn.note("report", report)
    log.info("similar businesses: %s", report)
    return JobResult(pairs, report)


def compare_pair_files(
    spark: SparkSession, predicted_path: str, truth_path: str
) -> DataFrame:
    """Compute precision and recall of a pairs CSV against ground truth, on the first two fields."""
    require_inputs(spark, predicted_path, truth_path)
    return evaluate_pairs(
        read_pairs(spark, predicted_path), read_pairs(spark, truth_path)
    )


def evaluate_banding(
    sets: SparseMatrix,
    banding: Banding,
    output_path: str,
    min_overlap: OverlapThreshold = HALF_SHARED,
) -> DataFrame:
    """Write the ground-truth pairs and those found by `banding` as CSV, then compare the two."""
    truth = materialize(
        sets.id_pairs(find_exact_row_pairs_with_band(sets, banding, min_overlap))
    )
    paths = f"{output_path}/found_pairs", f"{output_path}/true_pairs"
    with (
        delivery(sets.spark, paths[0]) as found_dir,
        delivery(sets.spark, paths[1]) as truth_dir,
    ):
        write_pairs(as_similar_pairs(truth.where(IS_CANDIDATE)), found_dir)
        write_pairs(as_similar_pairs(truth), truth_dir)
    return compare_pair_files(sets.spark, *paths)

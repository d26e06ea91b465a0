"""The command line: `python -m simrec --help`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from simrec.functions.hashing import HASHES_12, HASHES_20, HASHES_28, Banding
from simrec.jobs.ingest import ingest_files
from simrec.jobs.prediction import (
    ITEM_CASE,
    TRAINERS,
    USER_CASE,
    predict_ratings,
    score_prediction_file,
)
from simrec.jobs.scoring import score_pending_files
from simrec.jobs.similar_businesses import compare_pair_files, find_similar_businesses
from simrec.operators.item_cf import LINK_RULE
from simrec.operators.lsh import DEFAULT_BANDING
from simrec.operators.user_cf import NEIGHBOUR_THRESHOLD
from simrec.plans.catalog import QUERIES, run_query
from simrec.plans.inputs import write_and_reload
from simrec.session import build_session
from simrec.sources.delivery import run_records
from simrec.sources.store import Store

SEARCHES = {
    "seeded": DEFAULT_BANDING,
    "fixed-12": Banding(HASHES_12),
    "fixed-20": Banding(HASHES_20),
    "fixed-28": Banding(HASHES_28),
    "exact": None,
}
OVERLAP_RULES = {USER_CASE: NEIGHBOUR_THRESHOLD, ITEM_CASE: LINK_RULE}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("simrec").setLevel(logging.INFO)
    try:
        outcome = options.pop("command")(**options)
    except (FileNotFoundError, FileExistsError, argparse.ArgumentError) as error:
        parser.error(str(error))
    print(json.dumps(outcome, indent=2, default=str))


def similar(input: str, output: str, threshold: float, search: str) -> dict:
    """Write the pairs of businesses that largely share their raters."""
    banding = search if search == "seeded" else SEARCHES[search]
    return find_similar_businesses(
        build_session(), input, output, threshold, banding
    ).report


def predict(
    train: str,
    test: str,
    case: int,
    output: str,
    min_support: int | None,
    gate: str | None,
) -> dict:
    """Write predicted ratings. Case 1 is ALS, 2 user-based and 3 item-based filtering."""
    if (min_support and case not in OVERLAP_RULES) or (gate and case != ITEM_CASE):
        raise argparse.ArgumentError(None, f"case {case} does not take that option")
    options = (
        {"rule": replace(OVERLAP_RULES[case], min_common=min_support)}
        if min_support
        else {}
    )
    options |= {"banding": SEARCHES[gate]} if gate else {}
    return predict_ratings(build_session(), train, test, case, output, **options).report


def ingest(train: str, test: str, output: str) -> dict:
    """Turn rating files into typed tables, and quarantine the broken lines."""
    ingest_files(build_session(), {"train": train, "test": test}, output)
    return show(output)


def score(train: str, test: str, output: str, max_files: int | None) -> dict:
    """Score test files against a stored user model, going on where the last run stopped."""
    return {
        "files_left": score_pending_files(
            Store(build_session(), output), train, test, max_files
        )
    }


def rmse(predictions: str, test: str) -> dict:
    """Measure a CSV of predictions against the stars of rating files."""
    return score_prediction_file(build_session(), predictions, test).first().asDict()


def compare(found: str, truth: str) -> dict:
    """Measure precision and recall of one CSV of pairs against another."""
    return compare_pair_files(build_session(), found, truth).first().asDict()


def show(output: str) -> dict:
    """Tell what an output folder holds, and which of its subfolders are no longer needed."""
    records = run_records(build_session(), output)
    return (records if records.version else Store(records.spark, output)).describe()


def queries() -> dict:
    """List the ready-made queries."""
    return {
        name: function.__doc__.splitlines()[0] for name, function in QUERIES.items()
    }


def query(name: str, data_dir: str, output: str) -> dict:
    """Run a ready-made query on a folder of Parquet tables, and store its rows as "result".

    What the query itself writes goes to the subfolder "written".
    """
    write_and_reload(
        run_query(build_session(), name, data_dir, f"{output}/written"),
        output,
        "result",
    )
    return show(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "simrec", description="Similarity and rating jobs on Spark."
    )
    commands = parser.add_subparsers(required=True)
    special = {
        "case": {"type": int, "choices": sorted(TRAINERS)},
        "name": {"choices": QUERIES, "metavar": "name"},
        "--threshold": {
            "type": float,
            "default": 0.5,
            "help": "least Jaccard similarity",
        },
        "--search": {"choices": SEARCHES, "default": "seeded"},
        "--min-support": {
            "type": int,
            "help": "cases 2 and 3: least number of common ratings",
        },
        "--gate": {
            "choices": SEARCHES,
            "help": "case 3: how to find similar businesses (exact)",
        },
        "--max-files": {"type": int, "help": "stop after this many files"},
    }

    def add(command: Callable[..., dict], *arguments: str) -> None:
        about = command.__doc__
        subparser = commands.add_parser(command.__name__, help=about, description=about)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **special.get(argument, {}))

    add(similar, "input", "output", "--threshold", "--search")
    add(predict, "train", "test", "case", "output", "--min-support", "--gate")
    add(ingest, "train", "test", "output")
    add(score, "train", "test", "output", "--max-files")
    add(rmse, "predictions", "test")
    add(compare, "found", "truth")
    add(show, "output")
    add(queries)
    add(query, "name", "data_dir", "output")
    return parser

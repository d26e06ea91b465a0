"""Command-line interface for the corpus queries: `python -m simrec.llm --help`."""

import argparse
from collections.abc import Sequence

from simrec.llm import queries
from simrec.session import build_session

QUERIES = (
    queries.quality_ledger,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.main_texts,
    queries.nearest_embeddings,
    queries.balanced_shards,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "simrec.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="a folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Command-line entry point: ``python -m heatledger.llm QUERY DATA_DIR [--save FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from heatledger.llm import queries
from heatledger.session import build_session

QUERIES = (
    queries.repeated_passages,
    queries.near_duplicates,
    queries.boilerplate_lines,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.stated_licenses,
    queries.source_mix,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and save its result or print its first rows."""
    parser = argparse.ArgumentParser(prog="python -m heatledger.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        doc = inspect.getdoc(query).replace("`", "")
        subparser = subparsers.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="folder with each input table as <name>.parquet"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )

    args = parser.parse_args(argv)
    result = args.query(
        build_session(f"heatledger {args.query.__name__}"), args.data_dir
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()

"""Run one corpus operator on a snapshot and save its result as Parquet."""

import argparse

from tallyhouse.llm import queries
from tallyhouse.session import build_session

_QUERIES = (
    queries.near_duplicate_groups,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.nearest_neighbours,
    queries.quality_scores,
    queries.licence_labels,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.document_shards,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "snapshot", help="folder with one Parquet export per table"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    with build_session(args.query.__name__) as spark:
        args.query(spark, args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()

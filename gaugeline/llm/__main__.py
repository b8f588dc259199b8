"""CLI for corpus queries: ``python -m gaugeline.llm <query> --tables ... --output ...``."""

import argparse
from collections.abc import Sequence

from gaugeline.llm import queries
from gaugeline.session import build_session

QUERIES = [
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.token_counts,
    queries.piece_segmentations,
    queries.packed_sequences,
    queries.stored_token_ids,
    queries.embedding_neighbours,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="gaugeline.llm", description="Prepare text for language-model training."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument(
            "--tables",
            required=True,
            help="folder that holds documents.parquet and the others",
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

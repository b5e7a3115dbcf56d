"""Command-line entry point: `python -m snaphist.llm QUERY --input FOLDER --output FOLDER`."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from snaphist.llm import queries
from snaphist.session import get_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.license_scan,
        queries.texts_without_repeated_lines,
        queries.repeated_passages,
        queries.near_copy_classes,
        queries.near_embedding_classes,
        queries.pseudonymized_texts,
        queries.token_round_trip,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="snaphist.llm",
        description="Run one operator over a whole corpus and write its result as Parquet.",
        epilog="\n".join(
            f"{name:30}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of the queries below"
    )
    parser.add_argument(
        "--input",
        default=".",
        help="the folder with documents.parquet or embeddings.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

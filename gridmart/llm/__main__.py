"""Run a corpus operator over a folder of Parquet tables and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridmart.llm import queries
from gridmart.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.license_scan,
        queries.toxicity_scores,
        queries.exact_copies,
        queries.near_duplicates,
        queries.repeated_lines,
        queries.repeated_strings,
        queries.benchmark_leaks,
        queries.chat_transcripts,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gridmart.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as Parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

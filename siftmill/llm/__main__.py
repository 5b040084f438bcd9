"""Run one ready-made corpus query: ``python -m siftmill.llm QUERY INPUT OUTPUT``."""

import argparse

from siftmill.llm import queries
from siftmill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.predicted_languages,
        queries.leaked_secrets,
        queries.token_counts,
        queries.token_round_trip,
        queries.source_mix,
        queries.shard_placement,
        queries.top_inner_products,
        queries.nearest_embeddings,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="siftmill.llm", description="Run one corpus query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "input", help="folder that holds documents.parquet or embeddings.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    QUERIES[args.query](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a corpus query on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from airledger.llm import queries
from airledger.session import start_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.warc_round_trip,
        queries.page_texts,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.token_round_trip,
        queries.byte_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="airledger.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "corpus",
        help="the folder that holds documents.parquet, labels.parquet and so on",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    QUERIES[arguments.query](start_session(), arguments.corpus).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()

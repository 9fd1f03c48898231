"""Run one corpus query from the command line and store its result."""

import argparse
import json
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.runtime import get_session
from shelfcast.sources.parquet import write_parquet

QUERIES = (
    queries.byte_bpe,
    queries.source_mix,
    queries.hash_tree_shards,
    queries.near_duplicate_components,
    queries.secret_spans,
    queries.exact_top_k,
    queries.warc_round_trip,
    queries.predicted_languages,
    queries.repeated_strings,
    queries.quality_rules,
    queries.sentence_pieces,
    queries.conversation_trie,
    queries.repaired_turns,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, write its result to Parquet and print the row count."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="shelfcast.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="a .parquet path for the result"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](get_session(), args.tables)
    print(json.dumps({"n_rows": write_parquet(result_df, args.output).count()}))


if __name__ == "__main__":
    main()

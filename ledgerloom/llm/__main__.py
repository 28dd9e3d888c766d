"""Run one corpus query on a data directory: ``python -m ledgerloom.llm QUERY --data DATA [--output OUT]``."""

import argparse
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.session import build_session

QUERIES = (
    queries.repeated_passages,
    queries.url_verdicts,
    queries.archived_pages,
    queries.embedding_duplicates,
    queries.contaminated_documents,
    queries.source_mix,
    queries.simhash_duplicates,
    queries.balanced_shards,
    queries.quality_scores,
    queries.document_languages,
    queries.compressed_vectors,
    queries.token_alignments,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result as Parquet, or print the first rows if no output directory is given."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="ledgerloom.llm",
        epilog="\n".join(
            f"{name:<24}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", help="new folder for the result")
    args = parser.parse_args(argv)

    result_df = queries_by_name[args.query](
        build_session(f"ledgerloom {args.query}"), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

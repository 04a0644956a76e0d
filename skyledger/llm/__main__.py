"""Run one training-data query over a data folder and save its result."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from skyledger.llm import queries
from skyledger.runtime import build_session, scratch_scope

_QUERIES = {
    query.__name__: query
    for query in (
        queries.html_extraction,
        queries.quality_scores,
        queries.language_id,
        queries.language_model_scores,
        queries.simhash_groups,
        queries.source_mixture,
        queries.sentencepiece_tokens,
        queries.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = ArgumentParser(
        prog="python -m skyledger.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in _QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=_QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--output", required=True, help="a new folder to save the result in"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"skyledger {args.name}")
    with scratch_scope():
        _QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

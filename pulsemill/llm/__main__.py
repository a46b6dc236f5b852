"""CLI entry point: ``python -m pulsemill.llm QUERY --tables FOLDER [--output FOLDER]``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pulsemill.llm import queries
from pulsemill.session import build_session
from pulsemill.workspace import temporary_steps

_QUERIES = (
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.personal_data,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.toxicity_scores,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a ready-made corpus query on a folder of tables."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser(prog="pulsemill.llm", description=main.__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )
    args = parser.parse_args(arguments)
    with temporary_steps():
        result_df = queries_by_name[args.query](build_session(args.query), args.tables)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()

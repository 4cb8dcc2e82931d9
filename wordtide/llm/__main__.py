"""Command-line entry point: ``python -m wordtide.llm REPORT --data CORPUS [--output FOLDER]``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from wordtide.llm import plans
from wordtide.plans.catalog import discover_plans
from wordtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus report, and store it as Parquet or show the top of it."""
    reports = discover_plans(plans)
    parser = ArgumentParser(prog="wordtide.llm", description=main.__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("--data", required=True, help="the folder of the corpus")
    parser.add_argument("--output", help="a new Parquet folder for the whole result")
    args = parser.parse_args(argv)
    result = reports[args.report](build_session(f"wordtide {args.report}"), args.data)
    if args.output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()

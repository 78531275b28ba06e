"""Write one of the corpus reports as Parquet: python -m tillroll.llm REPORT TABLES_FOLDER NEW_OUTPUT_FOLDER"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillroll.llm.queries import REPORTS
from tillroll.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tillroll.llm",
        description="Write one of the corpus reports as Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "tables", help="folder that holds each table as <table>.parquet"
        )
        subparser.add_argument("output", help="new folder for the report")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""CLI to run a corpus query on a directory of tables and write Parquet output, or run a job on the given paths."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from kinrate.llm import jobs, queries
from kinrate.runtime.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "kinrate.llm", description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (queries, jobs):
        for name, handler in inspect.getmembers(module, inspect.isfunction):
            if handler.__module__ == module.__name__:
                subparser = subparsers.add_parser(
                    name, help=inspect.getdoc(handler).splitlines()[0]
                )
                subparser.set_defaults(run=handler)
                for arg in (
                    ("tables", "output")
                    if module is queries
                    else list(inspect.signature(handler).parameters)[1:]
                ):
                    subparser.add_argument(arg)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    handler = args.pop("run")
    spark = build_session(f"kinrate {handler.__name__}")
    if handler.__module__ == queries.__name__:
        handler(spark, args["tables"]).write.parquet(args["output"])
    elif result := handler(spark, **args):
        print(result)


if __name__ == "__main__":
    main()

"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from tillflow.cli import batch, reports, streams
from tillflow.cli.arguments import Call


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "tillflow", description="Sales and review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, streams, reports):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    args.action(Call(args))

"""CLI entry point for `python -m tillflow` and spark-submit."""

from tillflow.cli import main

main()

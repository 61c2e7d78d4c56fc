"""CLI entry point for `python -m wiretone` and `spark-submit`."""

from wiretone.cli import main

main()

"""CLI entry point for `python -m staymix` and spark-submit."""

from staymix.cli import main

main()

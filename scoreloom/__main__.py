"""CLI entry point for ``python -m scoreloom`` and ``spark-submit``."""

from scoreloom.cli import main

main()

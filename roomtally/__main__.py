"""CLI entry point for ``python -m roomtally`` and ``spark-submit``."""

from roomtally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

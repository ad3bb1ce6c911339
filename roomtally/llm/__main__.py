"""CLI entry point for ``python -m roomtally.llm``."""

from roomtally.llm.cli import main

if __name__ == "__main__":
    main()

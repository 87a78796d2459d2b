"""CLI entry point for ``python -m trendloom`` and ``spark-submit``."""

from trendloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

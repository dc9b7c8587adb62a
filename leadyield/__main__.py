"""CLI entry point for ``python -m leadyield`` and ``spark-submit``."""

from leadyield.cli import main

if __name__ == "__main__":
    main()

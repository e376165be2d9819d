"""CLI entry point for ``python -m cardtrail`` and ``spark-submit``."""

from cardtrail.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for ``python -m placeweave`` and ``spark-submit``."""

from placeweave.cli import main

if __name__ == "__main__":
    main()

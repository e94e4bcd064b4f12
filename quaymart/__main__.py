"""CLI entry point for ``python -m quaymart`` and ``spark-submit``."""

from quaymart.cli import main

if __name__ == "__main__":
    main()

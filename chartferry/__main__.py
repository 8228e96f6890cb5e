"""Entry point for ``python -m chartferry`` and ``spark-submit``."""

from chartferry.cli import main

if __name__ == "__main__":
    main()

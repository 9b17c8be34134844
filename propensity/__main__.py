"""CLI entry point for ``python -m propensity`` and ``spark-submit``."""

from propensity.cli import main

if __name__ == "__main__":
    main()

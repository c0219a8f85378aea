"""CLI entry point for ``python -m ridgepole`` and ``spark-submit``."""

from ridgepole.cli import main

if __name__ == "__main__":
    main()

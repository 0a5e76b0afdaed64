"""CLI entry point for ``python -m kerbwatt`` and ``spark-submit``."""

from kerbwatt.cli import main

if __name__ == "__main__":
    main()

"""CLI entry point for `python -m churnhouse` and `spark-submit`."""

from churnhouse.cli import main

if __name__ == "__main__":
    main()

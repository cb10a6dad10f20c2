"""CLI entry point for `python -m centavo` and `spark-submit`."""

from centavo.cli import main

if __name__ == "__main__":
    main()

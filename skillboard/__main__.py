"""CLI entry point for `python -m skillboard` and `spark-submit`."""

from skillboard.cli import main

if __name__ == "__main__":
    main()

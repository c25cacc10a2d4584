"""CLI entry point for `python -m poolgauge` and `spark-submit`."""

from poolgauge.cli import main

if __name__ == "__main__":
    main()

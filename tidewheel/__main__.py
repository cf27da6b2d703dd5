"""CLI entry point for `python -m tidewheel` and `spark-submit`."""

from tidewheel.cli import main

if __name__ == "__main__":
    main()

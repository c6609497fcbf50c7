"""CLI entry point for `python -m voltloom` and `spark-submit`."""

from voltloom.cli import main

if __name__ == "__main__":
    main()

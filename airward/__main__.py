"""CLI entry point. Run `python -m airward --help`, or pass this file to spark-submit."""

from airward.cli import main

if __name__ == "__main__":
    main()

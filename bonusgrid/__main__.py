"""CLI entry point for `python -m bonusgrid` and spark-submit."""

import sys

from bonusgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())

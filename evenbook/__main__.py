"""CLI entry point for ``python -m evenbook`` and ``spark-submit``."""

import sys

from evenbook.cli import main

if __name__ == "__main__":
    sys.exit(main())

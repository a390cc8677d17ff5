"""CLI entry point for ``python -m costloom`` and ``spark-submit``."""

import sys

from costloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point. Run ``python -m costloom.llm <command> --help`` for usage."""

import sys

from costloom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for `python -m scoreboard`."""

import sys

from scoreboard.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m roadlake`` and ``spark-submit``."""

import sys

from roadlake.cli import main

if __name__ == "__main__":
    sys.exit(main())

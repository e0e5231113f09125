"""CLI entry point for ``python -m monthlake`` and ``spark-submit``."""

import sys

from monthlake.cli import main

if __name__ == "__main__":
    sys.exit(main())

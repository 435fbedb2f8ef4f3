"""CLI entry point for ``python -m riskwatch`` and ``spark-submit``."""

import sys

from riskwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())

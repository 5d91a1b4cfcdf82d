"""CLI entry point. Run ``python -m windrow``, or submit this file with ``spark-submit``."""

import sys

from windrow.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m roomtide`` and ``spark-submit``."""

import sys

from roomtide.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for ``python -m valuelink`` and ``spark-submit``."""

import sys

from valuelink.cli import main

if __name__ == "__main__":
    sys.exit(main())

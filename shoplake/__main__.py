"""CLI entry point for ``python -m shoplake`` and ``spark-submit``."""

import sys

from shoplake.cli import main

if __name__ == "__main__":
    sys.exit(main())

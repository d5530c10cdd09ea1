"""CLI entry point for ``python -m tierlens`` and ``spark-submit tierlens/__main__.py``."""

import sys

from tierlens.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point: run ``python -m tillsight`` or pass this file to ``spark-submit``."""

import sys

from tillsight.cli import main

if __name__ == "__main__":
    sys.exit(main())

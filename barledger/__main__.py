"""CLI entry point. Run ``python -m barledger``, or pass this file to ``spark-submit``."""

import sys

from barledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

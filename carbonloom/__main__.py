"""Entry point for ``python -m carbonloom`` and for ``spark-submit``."""

import sys

from carbonloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Run a job with ``python -m chartwatch``, or by passing this file to ``spark-submit``."""

import sys

from chartwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m siteyield`` and ``spark-submit``."""

import sys

from siteyield.cli import main

if __name__ == "__main__":
    sys.exit(main())

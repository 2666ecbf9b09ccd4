"""Entry point for ``python -m podiumlake`` and ``spark-submit``."""

import sys

from podiumlake.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m roadtally`` and ``spark-submit``."""

import sys

from roadtally.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m riskloom`` and for ``spark-submit``."""

import sys

from riskloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

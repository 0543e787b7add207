"""Entry point for ``python -m airshed`` and ``spark-submit``."""

import sys

from airshed.cli import main

if __name__ == "__main__":
    sys.exit(main())

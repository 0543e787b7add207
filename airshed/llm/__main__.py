"""Entry point for ``python -m airshed.llm`` and ``spark-submit``."""

import sys

from airshed.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

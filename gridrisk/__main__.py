"""CLI entry point. Run ``python -m gridrisk`` or pass this file to ``spark-submit``."""

import sys

from gridrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())

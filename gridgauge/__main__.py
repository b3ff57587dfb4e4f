"""Entry point for ``python -m gridgauge``."""

import sys

from gridgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())

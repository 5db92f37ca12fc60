"""Entry point for ``python -m tallyfold`` and for spark-submit."""

import sys

from tallyfold.cli import main

if __name__ == "__main__":
    sys.exit(main())

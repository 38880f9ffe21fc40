"""Entry point for ``python -m tallyweave`` and for ``spark-submit``."""

import sys

from tallyweave.cli import main

if __name__ == "__main__":
    sys.exit(main())

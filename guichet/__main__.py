"""Entry point for ``python -m guichet`` and ``spark-submit``."""

import sys

from guichet.cli import main

if __name__ == "__main__":
    sys.exit(main())

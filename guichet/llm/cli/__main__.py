"""Entry point for ``python -m guichet.llm.cli`` and ``spark-submit``."""

import sys

from guichet.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

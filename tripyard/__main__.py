"""Entry point for ``python -m tripyard`` and ``spark-submit``."""

import sys

from tripyard.cli import main

if __name__ == "__main__":
    sys.exit(main())

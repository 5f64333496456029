"""Entry point for ``python -m linkset`` and ``spark-submit``."""

import sys

from linkset.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m chronatlas`` and for ``spark-submit``."""

import sys

from chronatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())

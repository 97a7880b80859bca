"""Entry point for ``python -m proxylake`` and for ``spark-submit``."""

import sys

from proxylake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())

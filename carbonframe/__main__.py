"""Entry point for ``python -m carbonframe`` and for ``spark-submit``."""

import sys

from carbonframe.cli import main

if __name__ == "__main__":
    sys.exit(main())

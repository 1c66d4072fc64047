"""Entry point for ``python -m linkgauge``. Can also be passed to ``spark-submit``."""

import sys

from linkgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())

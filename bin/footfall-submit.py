"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m footfall``."""

import sys

from footfall.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""CLI entry point for `python -m swaptally` and `spark-submit swaptally/__main__.py`."""

import sys

from swaptally.cli import main

if __name__ == "__main__":
    sys.exit(main())

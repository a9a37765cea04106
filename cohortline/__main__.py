"""CLI entry point for ``python -m cohortline``."""

import sys

from cohortline.cli import main

if __name__ == "__main__":
    sys.exit(main())

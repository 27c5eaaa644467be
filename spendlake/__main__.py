"""CLI entry point: `python -m spendlake --help`."""

import sys

from spendlake.cli import main

sys.exit(main())

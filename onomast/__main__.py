"""CLI entry point for `python -m onomast` and spark-submit."""

import sys

from onomast.cli import main

sys.exit(main())

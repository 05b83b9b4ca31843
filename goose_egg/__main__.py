"""CLI entry point for ``python -m goose_egg`` and ``spark-submit goose_egg/__main__.py``."""

import sys

from goose_egg.cli import main

sys.exit(main())

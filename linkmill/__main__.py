"""CLI entry point for ``python -m linkmill`` and ``spark-submit``."""

import sys

from linkmill.cli import main

sys.exit(main())

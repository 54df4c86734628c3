"""CLI entry point. Run with ``python -m shelfspark``, or pass this file to ``spark-submit``."""

import sys

from shelfspark.cli import main

sys.exit(main())

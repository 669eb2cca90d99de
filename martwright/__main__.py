"""CLI entry point. Run `python -m martwright`, or pass this file to spark-submit."""

import sys

from martwright.cli import main

sys.exit(main())

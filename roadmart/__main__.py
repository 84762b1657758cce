"""Entry point for `python -m roadmart` and spark-submit."""

import sys

from roadmart.cli import main

sys.exit(main())

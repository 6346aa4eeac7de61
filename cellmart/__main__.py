"""Entry point for ``python -m cellmart`` and for spark-submit."""

import sys

from cellmart.cli import main

sys.exit(main())

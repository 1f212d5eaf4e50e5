"""Entry point for ``python -m shelfrank`` and for ``spark-submit``."""

import sys

from shelfrank.cli import main

sys.exit(main())

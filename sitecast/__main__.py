"""Entry point for ``python -m sitecast`` and ``spark-submit``."""

import sys

from sitecast.cli import main

sys.exit(main())

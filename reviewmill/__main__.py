"""Entry point for ``python -m reviewmill`` and ``spark-submit``."""

import sys

from reviewmill.cli import main

sys.exit(main())

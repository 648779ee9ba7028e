"""Entry point for ``python -m reviewmill.llm`` and ``spark-submit``."""

import sys

from reviewmill.llm.cli import main

sys.exit(main())

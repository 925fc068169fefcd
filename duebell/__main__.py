"""Entry point for ``python -m duebell`` and ``spark-submit``."""

import sys

from duebell.cli import main

sys.exit(main())

"""Entry point for ``python -m geopulse``."""

import sys

from geopulse.cli import main

sys.exit(main())

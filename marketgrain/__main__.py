"""Entry point for ``python -m marketgrain``."""

import sys

from marketgrain.cli import main

sys.exit(main())

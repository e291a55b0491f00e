"""``python -m granary``: see :mod:`granary.cli`."""

import sys

from granary.cli import main

sys.exit(main())

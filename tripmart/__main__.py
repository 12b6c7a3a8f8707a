"""``python -m tripmart refresh ...``: the same as ``tripmart.plans.submit``."""

import sys

from tripmart.plans.submit import main

sys.exit(main())

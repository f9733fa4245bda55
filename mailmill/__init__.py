"""Load, enrich and analyse large email archives with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so executors don't need the package installed and
# always run the same version as the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

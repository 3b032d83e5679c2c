"""A medallion (Bronze, Silver, Gold) data lake of daily stock quotes, built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

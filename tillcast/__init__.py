"""Weekly sales forecasting for every store and department of a retail chain, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used in tasks are serialized with them and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Click-log features, install models and ensembles on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need NumPy, pandas
# and PyArrow but not this package. They should reference only plain data and functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

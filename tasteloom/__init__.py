"""Recommendation analytics on Spark: feature tables, factor models, embeddings and rankers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's task functions by value, so executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

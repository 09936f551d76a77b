"""Training-data operators: cleaning, scoring, deduplicating, mixing and encoding text."""

import sys

from pyspark import cloudpickle

# The functions that run in Python workers travel with each query, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that preprocess a document corpus for language model training.

Each operator reads its documented columns and ignores the rest. `jobs` applies each to its input table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

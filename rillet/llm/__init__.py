"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and a ready-made job taking
``(spark, data_dir)``.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so that these need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

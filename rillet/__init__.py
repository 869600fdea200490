"""rillet: composable Spark jobs for event logs, text and two-stream analytics.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``df.transform``; one function serves batch and streaming input wherever Spark
allows it.  Ready-made jobs live in :mod:`rillet.plans`, stream runners in
:mod:`rillet.streaming`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions that run on executors travel by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

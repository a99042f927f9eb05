"""Helpers that process Arrow batches inside Spark tasks.

They import nothing else from this library and are pickled by value with the task, so executors
do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

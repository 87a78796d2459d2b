"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators pass
extra columns through, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python kernels by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

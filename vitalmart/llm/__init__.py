"""Text corpus preparation for LLM training. The rest of the library does not depend on it.

Row-wise operators preserve their input columns and append their output columns. An input column
with the same name as an output column is overwritten; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

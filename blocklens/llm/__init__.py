"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; `queries` applies them to the tables in a directory.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

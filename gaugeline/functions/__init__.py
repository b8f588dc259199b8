"""Column expressions and base classes for user-defined functions."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

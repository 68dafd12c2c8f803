"""Operators that turn a raw document corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

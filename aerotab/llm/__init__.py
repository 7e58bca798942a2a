"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

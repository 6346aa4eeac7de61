"""Operators that prepare a text corpus for training a language model. The rest of the library does not use them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

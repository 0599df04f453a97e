"""Operators that prepare a text corpus for training language models.

Each module defines one DataFrame transformation, followed by a job that applies it to
the tables in a source folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

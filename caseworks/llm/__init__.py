"""Operators that prepare text corpora for training language models.

Functions that run inside Spark tasks are pickled by value, so executors need
no copy of this package on their Python path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

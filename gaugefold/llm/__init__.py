"""Operators that turn a table of documents into training data for language models.

Nothing else in the library imports this package. Its functions are pickled by value and shipped to
executors with each task, so it only needs to be installed where the job is submitted.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a table of documents into training data for language models.

Functions that run in Python tasks are sent to the executors with each job, so that executors
need pyspark, numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

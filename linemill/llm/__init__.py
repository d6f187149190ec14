"""Operators that prepare a corpus for training language models.

Each takes and returns DataFrames. :mod:`linemill.llm.queries` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

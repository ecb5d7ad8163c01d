"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

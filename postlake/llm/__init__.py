"""Corpus preparation for language model training: quality scoring, deduplication, data mixing and tokenization.

Operators take DataFrames with a ``text`` column, plus an integer ``doc_id`` where documents reference each other.
Null text is always treated as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

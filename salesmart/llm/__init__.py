"""Prepare text corpora for language-model training: filtering, deduplication, mixing, sharding and tokenizing.

Operators that only add columns preserve the input columns, overwriting any that share a name with an output column.
Several operators evaluate their input twice, to compute a result and then apply it, so the input must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

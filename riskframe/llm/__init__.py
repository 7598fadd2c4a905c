"""Corpus preparation for language-model training: filtering, deduplication, tokenization and archiving.

Nothing else in the library depends on this package. Joins on potentially skewed keys use materialized
tables with one row per key so that adaptive query execution can split skewed partitions. Keep AQE enabled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

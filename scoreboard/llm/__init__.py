"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Operators process each text in full, without truncation. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparing text corpora for training: extraction, filtering, deduplication, mixing, sharding."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need numpy, pyarrow and xxhash but not guichet.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: filtering, deduplication, scanning, mixing and encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

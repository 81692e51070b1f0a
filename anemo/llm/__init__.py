"""Preparation of text corpora for training: filtering, deduplication, decontamination, sharding and packing.

Functions that run in tasks are shipped by value, so executors need not have
the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

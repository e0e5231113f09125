"""Prepare a text corpus for training: filtering, deduplication, mixing, packing and sharding.

A document table has an integer ``doc_id`` column and a ``text`` column. Operators that return their
input rows preserve all other columns, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

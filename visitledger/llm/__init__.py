"""Prepare text corpora for language-model training: filter, deduplicate, scan, mix and format.

Each module implements one DataFrame operator. ``jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

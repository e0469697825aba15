"""Prepare a text corpus for training language models: score, filter, deduplicate, mix and store it.

Operators take document DataFrames with ``doc_id`` and ``text`` columns, and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

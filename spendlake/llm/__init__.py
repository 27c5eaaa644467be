"""Prepare text corpora and conversations for language model training.

Operators take and return DataFrames. Documents have an integer `doc_id` and a `text` column; IDs
may be null or duplicated. Each operator's docstring describes how it handles such rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

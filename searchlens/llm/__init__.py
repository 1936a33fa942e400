"""Corpus preprocessing for LLM training: archive reading, text extraction, filtering, deduplication and tokenization.

The operators take and return DataFrames; ``queries`` applies them to directories of tables. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

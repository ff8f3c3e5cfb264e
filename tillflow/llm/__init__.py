"""Text preprocessing for language model training: filtering, scoring, deduplication and packing.

Nothing else in the library depends on this package.

Unless documented otherwise, each operator reads the `doc_id` and `text` columns, ignores all other
columns regardless of name, treats null text as empty, and processes texts of any length without
truncation. It returns one row per input row, so duplicate rows are preserved and empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

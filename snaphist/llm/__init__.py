"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Operators that pass through other input columns
overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

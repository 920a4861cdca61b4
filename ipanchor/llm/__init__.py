"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a ``text`` column and, if it compares documents, an integer
``doc_id``. Other columns may have any name. When they are passed through, an output column
overwrites an input column of the same name. Empty input gives an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in Rollbook depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

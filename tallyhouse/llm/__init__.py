"""Text corpus preprocessing for language model training.

The operators take DataFrames with ``doc_id`` and ``text``; see ``corpus`` for how they handle
nulls, duplicate rows and extra columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators for preparing language-model training text.

Each module holds one operator over DataFrames of documents. The jobs that
apply them to the ``documents`` and ``pages`` tables are in ``jobs``.
"""

import sys

from pyspark import cloudpickle

# The Python parts of these operators travel with the tasks that need them, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare web-scale text, vectors and archives as training data.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and
``labels`` of a source folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside tasks. They travel with the job by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

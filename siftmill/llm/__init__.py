"""Operators that prepare text and embeddings for training language models.

Documents have an integer ``doc_id`` and a ``text``; embeddings have a ``vec_id`` and an
``embedding``. Operators read only the columns they specify, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

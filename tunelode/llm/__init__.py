"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

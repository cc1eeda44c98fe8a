"""Operators that prepare text for language-model training, and the jobs that run them.

Their Python stages travel to the executors by value, so a cluster needs numpy,
pyarrow, zstandard and tokenizers on its workers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

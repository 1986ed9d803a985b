"""Operators that prepare text corpora for training language models.

Their functions travel to the Python workers as code, not by name, so executors need no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text corpora for training language models.

Functions that run inside tasks are shipped with the job, so executors need
numpy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

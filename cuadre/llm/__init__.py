"""Operators that prepare text corpora for training language models.

The accounting packages do not depend on this one. Its task code is pickled by value and shipped
with each job, so executors need NumPy, PyArrow and the tokenizer libraries, but not ``cuadre``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

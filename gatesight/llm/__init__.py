"""Operators that prepare training data for language models. See README.md in this folder.

Operators that annotate rows preserve all input rows and columns, overwriting any column that has
the same name as an output column. Other operators read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Isolation forest sampling, training, scoring and persistence."""

from pyspark import cloudpickle

from gatesight.model import trees

# Pickle the tree code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(trees)

"""Preparation of text corpora for language-model training, as Spark jobs over whole tables."""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; ship their code with the tasks so executors need
# no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

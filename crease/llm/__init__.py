"""Preparing text corpora for training language models, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Code that runs in Python workers is sent with each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

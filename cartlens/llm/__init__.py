"""Preparing text corpora for language-model training: language identification,
token counts, toxicity, quality and personal-data checks, URL rules, duplicate
and benchmark removal, and source mixing, each as a Spark job over documents."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need pyspark
# and the third-party libraries but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

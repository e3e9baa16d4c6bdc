"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations):
language identification, exact and near deduplication, repeated-passage
removal, benchmark decontamination, licence and secret scans, toxicity scores,
chat formatting and sequence packing.  Operators take DataFrames and name their
input columns; the functions ``(spark, base)`` at the end of each module run them
over the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value: executors need numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

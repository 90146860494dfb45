"""Operators that prepare text corpora: filters, scores, near-duplicates, mixing.

Each module holds one operator as functions over DataFrames; ``queries`` applies
them to the standard tables of a folder. Python code inside tasks sees one Arrow
batch at a time, so its memory is bounded by the batch and not by the partition.
"""

import sys

from pyspark import cloudpickle

# the functions that run in tasks travel with the job, so workers need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

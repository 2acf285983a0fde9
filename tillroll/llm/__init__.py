"""Preparation of text corpora: deduplication, filtering, scoring, tokenising, packing, archiving."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

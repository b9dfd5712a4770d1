"""Preparation of web-scale text for language-model training.

Each module is one job on DataFrames: URL filters, exact and near duplicates,
language identification, secret scans, source mixing, tokenisation, chat
formatting, WARC archives and vector search.

Functions that run in Python on executors are shipped by value, so a cluster
only needs the third-party packages they use, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. All operators treat null text as
empty, split words on ASCII whitespace, and process texts without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

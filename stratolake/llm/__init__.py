"""Preparing text corpora for language-model training: one module per operation.

Every operation takes DataFrames, reads whole texts and leaves the input as it
is. A document is identified by its ``doc_id`` together with its text, so
repeated ids do not disturb each other. Nothing outside this subpackage
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

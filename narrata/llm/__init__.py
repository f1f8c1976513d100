"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this subpackage. Every operator takes and
returns DataFrames; ``narrata.llm.queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# the third-party packages but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

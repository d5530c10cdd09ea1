"""Text preprocessing for language model training: filtering, deduplication, formatting and tokenization.

A *documents* DataFrame has an integer ``doc_id`` column and a ``text`` column. Each operator documents how it handles
nulls, empty texts and duplicate rows. All operators accept empty input and tolerate extra columns with any name. An
operator that adds columns overwrites existing columns of the same name. Each text is loaded in full, so task memory
must be several times the size of the largest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

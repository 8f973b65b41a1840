"""Prepare a text corpus for language model training: extract, filter, deduplicate and mix.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with an integer `doc_id` and a `text` column, and process each text in full. Other columns are
ignored or passed through, regardless of name. Null text is treated as an empty string, and empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

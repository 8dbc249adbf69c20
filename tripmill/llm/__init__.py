"""Prepare a text corpus for language-model training: filter, deduplicate, decontaminate, pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Both may
contain duplicates or nulls. When a result includes `text_hash`, it distinguishes rows with the
same id.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

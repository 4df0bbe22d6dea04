"""Operators that prepare web pages and documents as training data for language models.

Documents have the columns ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and
``html``. Operators that add columns overwrite any input columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions unless documented otherwise:

* Null text is treated as empty, and texts of any length are processed without truncation.
* Duplicate rows are kept and get the same result. Empty input produces empty output with the usual schema.
* Other columns pass through. An input column with the same name as an output column is replaced, as in ``withColumn``.
"""

import sys

from termsight.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

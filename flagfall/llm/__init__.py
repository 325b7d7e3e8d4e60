"""Prepare a text corpus for language-model training: filtering, deduplication, privacy, packing and output.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``. All handle edge cases the same way:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* A document is identified by its id and text. Duplicate rows each get the same result.
* Rows with the same id but different texts are distinct documents, ordered by text hash.
* Null ids sort last and remain null in the output.
* Other columns are never read unless a parameter names them, so their names and values don't matter.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

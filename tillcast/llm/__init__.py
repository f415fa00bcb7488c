"""Text corpus preparation for language model training: filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. These
rules apply to all operators, in addition to those in each operator's docstring:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

This package is pickled by value and shipped with each task, so executors need its dependencies
installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a text corpus into training data for language models.

They read `doc_id` and `text`, or a page's `page_id`, `url` and `html`. Unless documented
otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Every input row produces one output row, even if its id is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

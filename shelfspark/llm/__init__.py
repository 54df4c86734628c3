"""LLM training data preparation: filtering, deduplication, redaction, formatting and mixing.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Texts are never truncated, and null text is treated as an empty string.
- An empty input produces an empty result with the usual schema.
- Extra input columns never affect an operator. A column with the same name as an output column is overwritten.
- Results don't depend on row order or partitioning, so a retried task produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's code by value, so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

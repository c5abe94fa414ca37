"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators follow these conventions, and
each documents how they apply to its output:

- Null text is treated as an empty string. Text is never truncated.
- Null `doc_id` values are treated as a single id that sorts after all others.
- A document is identified by the composite key of id and text. Rows with the same id but different
  text get separate results; rows with the same id and text get the same result.
- Operators read only their documented columns, so other columns can have any name. Filters
  return the input columns unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

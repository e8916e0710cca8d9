"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators follow these conventions:

- They accept any DataFrame and preserve its columns. An output column overwrites an input column of the same name;
  no other name collisions are possible.
- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- A document is identified by (id, text). Duplicate pairs get the same result, and ids may be null or non-unique.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text for training language models.

Nothing else in the library imports this subpackage. Its operators share these conventions:

- Null text is treated as an empty string. Empty input gives an empty result with the usual schema.
- An operator that adds columns keeps every input row, including duplicates and rows with a null id.
- Other input columns pass through regardless of name, except that an added column overwrites an
  input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

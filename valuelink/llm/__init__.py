"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. The operators require the ``llm`` extra.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's helpers into task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

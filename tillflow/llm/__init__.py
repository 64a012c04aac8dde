"""Text preprocessing for language-model training: filtering, deduplication, sanitisation, formatting and packing.

The rest of the library does not depend on this subpackage. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

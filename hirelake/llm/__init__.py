"""Text preprocessing for LLM training: scoring, filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed. Task code must
# therefore import individual names, and only from this package or from installed libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

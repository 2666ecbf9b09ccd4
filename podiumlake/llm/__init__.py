"""Text preprocessing operators for LLM training data: filtering, deduplication, search and tokenization.

Each module implements one DataFrame operator, and :mod:`podiumlake.llm.queries` applies them to a data directory.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

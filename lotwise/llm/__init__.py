"""Training data preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package. The functions it runs on executors are pickled by value and
shipped with their tasks, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

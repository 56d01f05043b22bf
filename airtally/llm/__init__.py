"""Training data preparation for language models: filtering, deduplication, tokenization, packing and sharding.

Document operators read the `doc_id` and `text` columns and always treat null text as empty. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

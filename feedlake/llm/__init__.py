"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, null text is treated as empty, each row is a separate document even if its ID
is null or duplicated, empty input produces empty output, and output columns overwrite existing
columns of the same name. Input text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

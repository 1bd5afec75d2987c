"""Text preprocessing for language model training: filtering, deduplication, scanning, mixing, packing and search.

Documents are rows with an integer `doc_id` and a `text`; vectors are rows with an integer `vec_id` and an `embedding`.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

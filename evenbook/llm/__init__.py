"""Text corpus preparation for language model training: cleaning, scoring, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
or ``source``. Every row is treated as a document, even if its id is null or duplicated. Other
columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

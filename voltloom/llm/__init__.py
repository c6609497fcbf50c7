"""Operators that turn raw text into training data for language models.

Unless documented otherwise, `documents` is a DataFrame with an integer `doc_id` and a string
`text`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party dependencies but not voltloom.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

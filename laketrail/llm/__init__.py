"""Prepare a corpus for training language models: archive, filter, deduplicate and tokenize it.

Operators are DataFrame transformations, and ``queries`` applies them to a directory of tables.
Nothing else in the library imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a web crawl into LLM training data. The rest of the library does not import this package."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

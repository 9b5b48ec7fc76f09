"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its jobs are defined in ``jobs``.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

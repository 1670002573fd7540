"""Spark pipelines that turn scraped parliamentary roll-call pages into tables, reports and models.

A *voting* is one roll call, and a *ballot* is one member's entry in it, including absences. A
*club* is a parliamentary group, a *party* is an election list, and a *print* is the document being
voted on.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side helpers by value, so the package does not need to be installed on
# executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

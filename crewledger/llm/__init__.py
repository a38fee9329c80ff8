"""Operators that turn a text corpus into training data for language models.

Each module defines one DataFrame operator, followed by a named query that applies it to a data
directory. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import crewledger

# Pickle the library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(crewledger)

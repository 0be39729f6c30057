"""Preparation of text for training language models: duplicates, leaks, secrets, licences, quality and tokens.

Every operator takes DataFrames and returns DataFrames.  ``linecraft.llm.queries``
applies each of them to whole tables in a folder.  Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions they run, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

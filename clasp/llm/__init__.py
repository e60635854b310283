"""Preparing text for language-model training: shards, tokens, filters and duplicates.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of
input tables.  Operators accept any extra columns and keep one output row per input
row unless their docstring says otherwise.  Working columns start with ``_llm_``, so
input columns of any other name never clash with them.
"""

import sys

from pyspark import cloudpickle

# Workers need not have this package installed: its functions travel inside the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

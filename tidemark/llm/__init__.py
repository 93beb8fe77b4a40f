"""Preparation of language-model training data: filters, near-duplicate removal,
decontamination, licence scans, source mixing and token output over document tables.

Operators take DataFrames and column names and return DataFrames.  ``jobs`` applies them
with their production parameters to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Ship the package to Python workers with each closure, so task code imports from any
# working directory on any executor.
cloudpickle.register_pickle_by_value(sys.modules["tidemark"])

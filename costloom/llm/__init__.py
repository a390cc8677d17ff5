"""Text corpus preprocessing for language model training.

Each operator is a DataFrame transformation; ``queries`` runs them on a folder of tables.
Operators that add columns preserve all input rows and columns, but overwrite any input column
with the same name as an added one. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

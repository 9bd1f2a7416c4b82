"""cairn: Spark-native data jobs for tabular classifiers, tree-model explanation,
document retrieval and episode statistics.

Operators take and return DataFrames; ``cairn.plans`` binds them to a folder of
Parquet tables, one function ``(spark, tables_dir) -> DataFrame`` per named job.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers with their code, so an
# executor needs no copy of the package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

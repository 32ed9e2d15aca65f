"""martsmith: retail analytics on Spark.

Loads shop and warehouse-management extracts into a raw layer, builds order
and sales-line marts, segments customers by recency, frequency and monetary
value, ranks cities and countries as warehouse sites, and reconciles counts
and revenue between layers, all as DataFrame jobs.
"""

import sys

from pyspark import cloudpickle

# The few operators that run Python on executors (Arrow batches through
# numpy) close over functions of this package.  Pickling the package by
# value lets those tasks run on executors where it is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

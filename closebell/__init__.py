"""End-of-day market data on Spark: ingest, indicators, reports and research jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's UDFs by value, so executors need numpy, pandas and pyarrow
# but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

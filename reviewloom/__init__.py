"""Ingest, enrich and analyse Chinese book reviews on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize the Arrow UDF helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

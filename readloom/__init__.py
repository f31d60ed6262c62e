"""Short-read sequencing analytics on Spark, from paired FASTQ to filtered VCF."""

import sys

from pyspark import cloudpickle

# Pickle the few array helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Marketplace order data on Spark: CSV drops, raw tables, audited staging, a star schema, marts and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

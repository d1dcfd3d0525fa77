"""Retail transaction analytics on Apache Spark.

``functions``  column expressions for parsing, dates, labels and invoice line rules
``operators``  statistics, ordering, encoding and models for any DataFrame
``sources``    readers for tables, CSV exports and workbooks, and the table writer
``retail``     retail analyses that transform invoice lines into result tables
``streaming``  table updates from streams and incremental loads
``plans``      built-in queries and jobs that take a SparkSession and a data directory
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

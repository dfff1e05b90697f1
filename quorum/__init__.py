"""quorum: analytics for data split across several collaborating parties, on Spark.

The library loads party tables from common file formats, cleans and derives
features, filters, samples, joins, sorts and summarises them, keeps per-key
running totals over tables and streams, and trains linear models by averaging
per-party gradients (in plain text: there is no privacy guarantee).

Every operator is a DataFrame or Structured Streaming transformation, so Spark
plans, schedules and scales the work.

Sub-packages:

* ``functions``  Column expressions (party-id cleaning, vector math, seeded noise).
* ``operators``  DataFrame -> DataFrame transforms (scores, counters, gradients,
  samples, federated training, batch UDF maps).
* ``sources``    Readers for tables, files, shards and generated data.
* ``streaming``  Structured Streaming jobs with restartable progress.
* ``plans``      One function per named query / job, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so batch maps and
# grouped UDFs run on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

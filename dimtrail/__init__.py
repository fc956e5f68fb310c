"""dimtrail: slowly changing dimensions (Types 2, 3 and 4) maintained with Spark DataFrames.

The package is organised by role:

* ``functions`` – column expressions shared by the operators (typed NULLs, null-safe
  comparisons, CSV field parsing).
* ``operators`` – pure DataFrame -> DataFrame transformations: the merge kernels for each
  history policy, change sets, point-in-time lookups, data-quality checks and sketches.
* ``sources`` – readers for stored tables, the change feed, dropped CSV lines and JDBC.
* ``sinks`` – durable, restart-safe writes (a small commit log per table location).
* ``plans`` – whole jobs over a folder of tables, each a function ``(spark, folder)``.
* ``streaming`` – Structured Streaming drivers that apply the feed per micro-batch.
"""

__version__ = "0.1.0"

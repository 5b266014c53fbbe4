"""lakecheck: load raw government extracts into typed tables and monitor their quality with Spark.

The package has four layers:

* ``functions`` -- column expressions that parse locale-formatted text (money, counts, codes).
* ``sources`` -- readers for the raw extracts (Parquet, headerless ISO-8859-1 delimited files,
  zipped extracts) and writers that replace whole tables or single partitions safely.
* ``operators`` -- the data-quality engine: rule types, partition scopes, SQL rules, rule suites and
  the audit log.
* ``plans`` and ``streaming`` -- the jobs a data team runs: loads, suite runs, consistency reports,
  profiles and continuous ingestion.

Every job is a DataFrame or Spark SQL plan; nothing is pulled through the driver except rule
metrics, which are a handful of numbers per rule. ``python -m lakecheck`` loads the extracts,
validates a suite or runs it from the command line.
"""

__version__ = "0.1.0"

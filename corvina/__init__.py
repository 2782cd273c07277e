"""corvina: text, table and log-stream analytics on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (splitting, trimming, hashing).
* ``sources`` - readers for parquet tables, text trees, JDBC and catalogs.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over log lines.
"""

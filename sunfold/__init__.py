"""sunfold: city-day weather analytics on Spark.

The library turns daily history exports, stored forecast responses and landed
observation files into one cleaned city-day history, keeps a star schema up to
date incrementally, and answers comfort questions ("when is the best time to
visit each city?") as Spark DataFrames.

Layout:

* ``functions``  Column -> Column helpers (parsing, rounding, season, labels).
* ``operators``  DataFrame -> DataFrame steps (normalize, clean, dedupe, ids).
* ``sources``    readers and writers for the raw inputs and stored tables.
* ``plans``      composed queries: history merge, star schema, profiles, reports.
* ``jobs``       end-to-end batch jobs that write tables (backfill, daily, rebuild).
* ``streaming``  Structured Streaming ingestion of landed files and responses.
* ``catalog``    every job and report as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

"""portolan: a Spark library that builds and queries a star-schema warehouse of traveller arrivals.

Raw monthly arrival records and lookup files (ports, countries, states, product by state,
airlines, airports, temperatures, demographics) are cleaned into five dimensions and one fact
table, loaded month by month into partitioned Parquet in a way that is safe to rerun, checked,
and queried with composable ``DataFrame -> DataFrame`` functions.

Subpackages:

* ``functions``: column expressions (casts, date decoding, season and label decoding).
* ``sources``: readers for delimited, JSON, Parquet and code-label files, and writers.
* ``operators``: reusable building blocks (size-checked broadcast joins, ranks, correlations,
  sketches).
* ``plans``: the warehouse itself: cleaning, dimensions, the fact, analytics, estimates, the
  forecast, loads and checks, and dashboard summaries.
* ``streaming``: continuous ingestion and continuously maintained counts.
* ``jobs``: one function per named query, taking ``(spark, root)`` where ``root`` holds the
  raw tables as ``<name>.parquet``.
* ``llm``: operators that prepare text for training language models; stands by itself.
* ``cli``: the command line a scheduler runs (build, load months, check, publish, query).
"""

__version__ = "0.1.0"

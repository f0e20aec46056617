"""Film-rental analytics on Apache Spark.

The package answers questions about a chain of film-rental stores: what the
catalog holds, which films, actors, categories, stores and cities earn or rent
most, how renters behave, and how clean the feeds are. Every query is a
function that takes Spark DataFrames (or a ``SparkSession`` and a folder of
tables) and returns a lazy DataFrame built from Spark's own operators, so
Catalyst can prune columns, push filters into the scan and choose join
strategies at run time.

Subpackages:

* ``sources``   - reading the rental tables from Parquet folders or JDBC databases
* ``functions`` - column expressions shared by many queries
* ``operators`` - reusable building blocks (newest row versions, skew-safe
  ranking and running totals, co-occurrence pairs, graph iterations)
* ``plans``     - the queries themselves, grouped by subject
* ``streaming`` - Structured Streaming jobs over the rental and payment feeds
* ``jobs``      - one entry per query taking ``(spark, folder)``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]

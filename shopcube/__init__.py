"""shopcube: retail order analytics on Apache Spark.

The package turns a store's order data into tables and reports with plain
DataFrame, SQL, Structured Streaming and MLlib code:

* ``sources``    - table loading with declared types, CSV feeds, JSON documents,
                   versioned snapshots on any Hadoop-compatible file system.
* ``functions``  - small column expressions shared by the operators.
* ``operators``  - DataFrame-to-DataFrame building blocks: dense surrogate
                   keys, validated appends, type-2 dimension replay, fact
                   binding, upserts, the demand cube and the demand forecast.
* ``plans``      - the named jobs and reports, each a function of
                   ``(spark, tables_dir)`` that reads the tables and returns a
                   DataFrame.
* ``streaming``  - the continuous forms of the cube, the delivery status table
                   and the warehouse replay.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
